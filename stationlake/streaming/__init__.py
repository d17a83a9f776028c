"""Structured Streaming jobs that update tables from files arriving in an inbox directory.

The jobs do not use watermarks, because backfills deliver rows that are a year old. State is kept
in tables or in Spark's state store, and batch processing is idempotent, so a job can be stopped
at any time and restarted from its checkpoint.
"""
