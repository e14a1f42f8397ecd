"""Structured Streaming jobs over arriving monthly deliveries of admission records."""
