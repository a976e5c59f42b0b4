"""Structured Streaming jobs that consume a landing log incrementally."""
