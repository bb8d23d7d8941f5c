"""Structured Streaming jobs over landed pull-request pages."""
