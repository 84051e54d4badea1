"""Structured Streaming jobs: running word counts over line streams and the
decoding and summary of a JSON sensor stream."""
