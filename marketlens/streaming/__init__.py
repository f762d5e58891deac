"""Structured Streaming jobs: exactly-once order ingest and continuously
maintained monthly executive metrics."""
