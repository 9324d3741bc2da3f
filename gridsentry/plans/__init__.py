"""Ready-made pipelines: each takes a session and a folder of tables and returns one result.

Reports read either an export or a live store. Pipelines that write, such as loads, refreshes and
streams, are dry runs of the real job: they read their input from an export and write their tables
to a temporary store, so the input folder is never modified.

Each module has a companion ``<module>_sql.py`` with DuckDB reference queries for the tests.
"""
