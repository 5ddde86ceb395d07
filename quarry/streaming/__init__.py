"""Structured Streaming versions of the flight, word-pair and card jobs."""
