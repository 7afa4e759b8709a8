SELECT *,
    ['Down', 'Flat', 'Up'][sign(close - open) + 2] AS direction,
    abs(close - open) AS body,
    greatest(high, open, close) - greatest(open, close) AS upper_wick,
    least(open, close) - least(low, open, close) AS lower_wick,
    100 * (open / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1) AS gap_pct
FROM $sound_bars
