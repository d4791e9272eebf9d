"""Structured Streaming jobs over the live feed, with the landing tables and sinks they use."""
