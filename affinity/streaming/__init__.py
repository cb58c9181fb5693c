"""Structured Streaming jobs over the post stream and the ID feed."""
