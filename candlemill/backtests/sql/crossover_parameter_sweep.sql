WITH means AS (
    SELECT symbol, date, close, unnest([7, 12, 20, 26, 50, 200]) AS length,
        unnest([sma_7, ema_12, sma_20, ema_26, sma_50, sma_200]) AS mean
    FROM $sound_indicators
),
positions AS (
    SELECT symbol, date, f.length AS fast, s.length AS slow, f.close, f.close / lag(f.close) OVER w AS factor,
        lag(f.mean > s.mean * (1 + 1e-9), 1, false) OVER w AS held,
        lag(f.mean > s.mean * (1 + 1e-9), 2, false) OVER w AS held_before
    FROM means f JOIN means s USING (symbol, date)
    WHERE f.length < s.length
    WINDOW w AS (PARTITION BY symbol, f.length, s.length ORDER BY date)
)
SELECT symbol, fast, slow, count(*) FILTER (held) AS bars_held, count(*) FILTER (held AND NOT held_before) AS entries,
    product(if(held, factor, 1)) AS growth, arg_max(close, date) / arg_min(close, date) AS hold_growth
FROM positions
GROUP BY ALL
