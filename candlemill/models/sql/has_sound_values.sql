isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
AND least(open, high, low, close) > 0 AND volume >= 0 AND high >= low
