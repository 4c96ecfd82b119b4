"""Ingestion of vendor files."""
