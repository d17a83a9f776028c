"""Jobs that ingest provider responses and station files into tables."""
