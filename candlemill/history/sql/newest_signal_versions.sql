SELECT * EXCLUDE (close, price_change) FROM $rsi_signal_history
WHERE symbol = 'QZEVRA'
ORDER BY date DESC, valid_from DESC
LIMIT 20
