-- Reads the caller's `versions`, whose column `origin` orders versions of equal time.
SELECT symbol, valid_from AS restated_at, median(close / previous_close) AS factor,
    factor <= 0.8 + 0.8e-9 OR factor >= 1.25 - 1.25e-9 AS is_split
FROM (
    SELECT *, lag(close) OVER (PARTITION BY symbol, date ORDER BY valid_from, origin, scd_id) AS previous_close
    FROM versions
    WHERE symbol IS NOT NULL AND isfinite(close) AND close > 0
)
WHERE close <> previous_close
GROUP BY symbol, valid_from
HAVING count(DISTINCT date) >= 10
