"""Structured Streaming jobs: topic source, raw landing, cleaning to serving, keyed state."""
