"""Parquet tables with atomic writes, and the event store built on them."""
