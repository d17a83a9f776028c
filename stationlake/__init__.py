"""Spark jobs that ingest, aggregate, validate and report on weather station observations."""

__version__ = "0.1.0"
