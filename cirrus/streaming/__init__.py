"""Structured Streaming jobs over arriving readings and archives."""
