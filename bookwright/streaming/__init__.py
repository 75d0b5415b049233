"""Structured Streaming jobs: a :class:`~bookwright.streaming.stream.Stream` and its steps."""
