"""Structured Streaming over landed vendor responses."""
