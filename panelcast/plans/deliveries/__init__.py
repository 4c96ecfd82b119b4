"""Corrections, relabelling and export of delivered reports."""
