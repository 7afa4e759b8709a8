WITH indicators AS $sound_indicators,
outcomes AS (
    SELECT b.rsi_signal, b.trend_signal, b.horizon, 100 * (later.close - b.close) / b.close AS return_pct
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM indicators WHERE bar_no >= 20) b
    JOIN indicators later ON later.symbol = b.symbol AND later.bar_no = b.bar_no + b.horizon
)
SELECT rsi_signal, trend_signal, horizon, count(*) AS cases, avg(return_pct) AS mean_return_pct,
    median(return_pct) AS median_return_pct, avg((return_pct > 0)::DOUBLE) AS up_share
FROM outcomes
GROUP BY ALL
