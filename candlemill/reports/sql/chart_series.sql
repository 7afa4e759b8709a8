SELECT symbol, date,
    unnest(['close', 'sma_7', 'sma_20', 'sma_50', 'sma_200', 'volume', 'avg_volume_20', 'macd',
        'rsi_14', 'upper_band', 'lower_band']) AS series,
    unnest(['price', 'price', 'price', 'price', 'price', 'volume', 'volume', 'macd', 'rsi', 'rsi', 'rsi']) AS chart,
    unnest([close, sma_7, sma_20, sma_50, sma_200, volume, avg_volume_20, macd, rsi_14, 70, 30]) AS value
FROM $staged_indicators
WHERE symbol IS NOT NULL
