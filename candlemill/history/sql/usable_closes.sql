SELECT *, lag(close) OVER w AS previous_close, row_number() OVER w AS version_no
FROM price_versions
WHERE symbol IS NOT NULL AND isfinite(close) AND close > 0
WINDOW w AS (PARTITION BY symbol, date ORDER BY valid_from, scd_id)
