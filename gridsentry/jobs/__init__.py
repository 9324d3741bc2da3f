"""Batch jobs that write to the store. Each commits atomically."""
