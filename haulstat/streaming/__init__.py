"""Structured Streaming jobs: rollups, dedup, sentiment and counts kept current as rows arrive."""
