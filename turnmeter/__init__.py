"""Coding assistant usage telemetry on Spark: ingestion, task linking, deduplicated storage and reporting."""

__version__ = "0.1.0"
