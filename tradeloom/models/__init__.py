"""Models trained on trade data."""
