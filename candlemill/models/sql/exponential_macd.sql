WITH averages AS (
    SELECT symbol, date, close,
        list_reduce(list(close) OVER w, lambda mean, x: 2 / 13 * x + 11 / 13 * mean) AS ema_exact_12,
        list_reduce(list(close) OVER w, lambda mean, x: 2 / 27 * x + 25 / 27 * mean) AS ema_exact_26
    FROM $sound_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
lines AS (
    SELECT *, ema_exact_12 - ema_exact_26 AS macd_exact,
        list_reduce(list(ema_exact_12 - ema_exact_26) OVER w, lambda mean, x: 0.2 * x + 0.8 * mean) AS signal_line
    FROM averages
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT *, macd_exact - signal_line AS histogram FROM lines
