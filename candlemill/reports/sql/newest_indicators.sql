SELECT symbol, date, close, sma_20, rsi_14, rsi_signal, trend_signal, volume_signal
FROM $staged_indicators
WHERE symbol IS NOT NULL
QUALIFY bar_no > max(bar_no) OVER (PARTITION BY symbol) - 20
