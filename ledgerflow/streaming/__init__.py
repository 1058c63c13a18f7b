"""Structured Streaming jobs: continuous imports and running totals."""
