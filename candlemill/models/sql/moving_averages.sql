SELECT symbol, date, close, volume, daily_return_pct, sma_7, sma_20, sma_50, sma_200, avg_volume_20,
    ema_12, ema_26, macd, $run_ts AS transformed_at
FROM $staged_indicators
