"""Structured Streaming utilities shared by the streaming jobs."""
