"""Accuracy of the estimators on held-out sales."""
