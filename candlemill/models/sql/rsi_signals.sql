SELECT symbol, date, close, price_change, rsi_14, rsi_signal, $run_ts AS transformed_at
FROM $staged_indicators
