"""Structured Streaming jobs over the live sample feed."""
