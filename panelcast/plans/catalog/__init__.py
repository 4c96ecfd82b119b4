"""Packs, therapy classes and procurement awards."""
