"""Structured Streaming jobs: posts ingest, message consume and dedupe, hourly counts, price upserts."""
