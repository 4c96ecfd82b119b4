"""Transformation of vendor feeds into the fact table."""
