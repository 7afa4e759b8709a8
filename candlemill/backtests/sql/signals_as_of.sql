WITH bars AS (SELECT *, (as_of, symbol) AS series, date AS step FROM $prices_as_of WHERE $has_sound_values)
SELECT as_of, symbol, date, close, sma_7, sma_20, sma_50, sma_200, macd, rsi_14, rsi_signal, trend_signal, volume_signal
FROM $indicators_of_bars
QUALIFY date = max(date) OVER (PARTITION BY as_of, symbol)
