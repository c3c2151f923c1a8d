"""Structured Streaming jobs: raw files to the zone, and incremental loads."""
