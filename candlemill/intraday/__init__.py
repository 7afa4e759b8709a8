"""Processing of trades and one-minute bars, whose series are much longer and more skewed than daily series."""
