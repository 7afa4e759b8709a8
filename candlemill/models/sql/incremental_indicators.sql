WITH bars AS (SELECT *, symbol AS series, date AS step FROM $upsert_price_loads)
SELECT symbol, date, close, volume, sma_7, sma_20, sma_50, sma_200, avg_volume_20, macd, rsi_14
FROM $indicators_of_bars
