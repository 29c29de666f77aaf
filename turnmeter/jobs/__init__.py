"""Batch jobs that write tables. Each is safe to rerun, and a failed run leaves its tables unchanged."""
