SELECT symbol, date, close, sma_7, sma_20, sma_50, macd
FROM $staged_indicators
WHERE symbol = 'QZEVRA'
QUALIFY bar_no > max(bar_no) OVER () - 10
