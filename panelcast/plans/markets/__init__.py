"""Market analyses of the panel."""
