"""Structured Streaming jobs over the sensor topic."""
