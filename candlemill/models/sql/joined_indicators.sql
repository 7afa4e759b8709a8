SELECT bar.*, high - low AS daily_range, (bar.close - open) / open * 100 AS daily_return_pct,
    sma_7, sma_20, sma_50, sma_200, ema_12, ema_26, macd, avg_volume_20, rsi_14, rsi_signal,
    if(sma_7 > sma_20 * (1 + 1e-9), 'Bullish', if(sma_20 > sma_7 * (1 + 1e-9), 'Bearish', 'Neutral')) AS trend_signal,
    if(bar.volume > avg_volume_20 * (1 + 1e-9), 'High Volume', 'Normal Volume') AS volume_signal,
    $run_ts AS created_at
FROM $staged_bars bar
LEFT JOIN $moving_averages USING (symbol, date)
LEFT JOIN $rsi_signals USING (symbol, date)
