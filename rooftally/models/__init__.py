"""Models fitted to the market data."""
