"""Donor selection, growth rates and panel imputation."""
