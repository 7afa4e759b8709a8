"""Statistical models fitted to price bars: forecasting, risk and market structure."""
