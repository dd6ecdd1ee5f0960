"""Models fitted to claims data: price levels, expected prices and peer groups."""
