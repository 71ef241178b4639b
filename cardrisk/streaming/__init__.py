"""Structured Streaming jobs: scoring, metric logging, labels, window counts and hot reloading."""
