"""Structured Streaming jobs: latest-version snapshot ingest and monthly leaver counts, both restartable."""
