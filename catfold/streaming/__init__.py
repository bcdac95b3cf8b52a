"""Structured Streaming jobs over the lake post snapshots."""
