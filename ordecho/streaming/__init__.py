"""Streaming jobs: stored results kept current while inputs arrive."""
