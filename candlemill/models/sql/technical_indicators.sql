SELECT symbol, date, open, high, low, close, volume, daily_range, daily_return_pct,
    if(symbol IS NULL, NULL, sma_7) AS sma_7,
    if(symbol IS NULL, NULL, sma_20) AS sma_20,
    if(symbol IS NULL, NULL, sma_50) AS sma_50,
    if(symbol IS NULL, NULL, sma_200) AS sma_200,
    if(symbol IS NULL, NULL, ema_12) AS ema_12,
    if(symbol IS NULL, NULL, ema_26) AS ema_26,
    if(symbol IS NULL, NULL, macd) AS macd,
    if(symbol IS NULL, NULL, avg_volume_20) AS avg_volume_20,
    if(symbol IS NULL, NULL, rsi_14) AS rsi_14,
    if(symbol IS NULL, NULL, rsi_signal) AS rsi_signal,
    if(symbol IS NULL, 'Neutral', trend_signal) AS trend_signal,
    if(symbol IS NULL, 'Normal Volume', volume_signal) AS volume_signal,
    $run_ts AS created_at
FROM $staged_indicators
