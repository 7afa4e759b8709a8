WITH delivered AS (
    SELECT symbol, date, bool_or($has_sound_values IS TRUE) AS is_sound
    FROM raw_prices SEMI JOIN trading_days USING (date)
    WHERE symbol IS NOT NULL
    GROUP BY ALL
),
neighbours AS (
    SELECT symbol, date AS earlier, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS later
    FROM delivered WHERE is_sound
)
SELECT n.symbol, min(t.date) AS gap_start, max(t.date) AS gap_end, count(*)::INTEGER AS missing_days,
    count(d.date)::INTEGER AS days_rejected
FROM neighbours n
JOIN trading_days t ON t.date > n.earlier AND t.date < n.later
LEFT JOIN delivered d ON d.symbol = n.symbol AND d.date = t.date
GROUP BY n.symbol, n.earlier
