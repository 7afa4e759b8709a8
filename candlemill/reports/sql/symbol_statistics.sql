SELECT symbol, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
    min(low) AS min_low, max(high) AS max_high, avg(close) AS avg_close, median(close) AS median_close,
    avg(volume) AS avg_volume, stddev_samp(100 * (close - previous) / previous) AS volatility_pct,
    100 * (arg_max(close, date) - arg_min(close, date)) / arg_min(close, date) AS total_return_pct,
    max(100 * (peak - close) / peak) AS max_drawdown_pct
FROM (
    SELECT *, lag(close) OVER w AS previous, max(close) OVER w AS peak
    FROM $sound_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
GROUP BY symbol
