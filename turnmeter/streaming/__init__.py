"""Structured Streaming jobs that update the event store and its aggregates as files land.

Machines can report days late, so no job uses a watermark and late data is never dropped. Each
job takes its landing directories, an output location and a checkpoint directory, and returns the started
query. By default it processes all available data and stops; if ``every`` is set, it keeps running.
"""
