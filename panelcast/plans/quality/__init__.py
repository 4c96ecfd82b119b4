"""Data quality checks for the feeds, lookup tables and panel."""
