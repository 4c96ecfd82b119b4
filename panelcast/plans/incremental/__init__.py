"""Incremental merges into stored tables."""
