"""Facility universe, district matching and sales projection."""
