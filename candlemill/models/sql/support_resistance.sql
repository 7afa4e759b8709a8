WITH bars AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS bar_no FROM $sound_bars)
SELECT b.symbol, b.date, b.close,
    min(e.low) AS support,
    first(e.date ORDER BY e.low, e.date DESC) AS support_date,
    max(e.high) AS resistance,
    first(e.date ORDER BY e.high DESC, e.date DESC) AS resistance_date,
    CASE WHEN b.close > resistance THEN 'Up' WHEN b.close < support THEN 'Down' ELSE 'Inside' END AS breakout
FROM bars b
LEFT JOIN bars e ON e.symbol = b.symbol AND e.bar_no BETWEEN b.bar_no - 20 AND b.bar_no - 1
GROUP BY b.symbol, b.date, b.close
