"""Streaming jobs over the scoring request feed."""
