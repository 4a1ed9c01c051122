"""Incremental jobs: Structured Streaming sources with exactly-once table upserts."""
