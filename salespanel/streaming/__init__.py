"""Structured Streaming jobs: the landing area and the run log read as streams."""
