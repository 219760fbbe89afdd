"""Structured Streaming jobs; each also accepts a batch DataFrame where that makes sense."""
