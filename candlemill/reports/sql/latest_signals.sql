SELECT symbol, date, close, volume, daily_return_pct, sma_7, sma_20, sma_50, sma_200, macd, avg_volume_20,
    rsi_14, rsi_signal, trend_signal, volume_signal
FROM $staged_indicators
WHERE symbol IS NOT NULL
QUALIFY date = max(date) OVER (PARTITION BY symbol)
