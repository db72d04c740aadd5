"""Structured Streaming jobs: the rollup kept current from landing files or a sale topic."""
