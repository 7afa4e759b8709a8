WITH bars AS (SELECT *, symbol AS series, ts AS step FROM $latest_minute_bars)
SELECT symbol, ts, close, sma_7, sma_20, sma_50, sma_200, macd, avg_volume_20, rsi_14,
    rsi_signal, trend_signal, volume_signal
FROM $indicators_of_bars
