SELECT symbol, date, close, rsi_14, rsi_signal FROM $staged_indicators WHERE rsi_signal <> 'Neutral'
