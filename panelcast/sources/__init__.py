"""Readers for input tables and vendor files, and writers for results."""
