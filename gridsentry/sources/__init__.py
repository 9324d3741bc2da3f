"""Data sources and sinks: exported tables, landing folders and the table store."""
