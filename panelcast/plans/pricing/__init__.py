"""Panel prices, manual price overrides and price changes."""
