"""Structured Streaming sources, windowed aggregations and sinks for message feeds."""
