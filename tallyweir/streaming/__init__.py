"""Structured Streaming jobs and a utility for replaying tables through them."""
