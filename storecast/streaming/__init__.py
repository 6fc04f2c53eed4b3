"""Structured Streaming jobs: continuous CSV loads, change merges and revenue."""
