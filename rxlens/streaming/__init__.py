"""Structured Streaming jobs: the fact, the trend and the landing listing kept current."""
