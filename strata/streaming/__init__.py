"""Structured Streaming jobs: running rating statistics, hourly event counts, event
deduplication, late-dropping hourly windows and exactly-once loan file ingest."""
