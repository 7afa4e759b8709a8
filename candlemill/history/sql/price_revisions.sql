SELECT scd_id, symbol, date, (row_number() OVER w)::INTEGER AS version_no, close,
    lag(close) OVER w AS previous_close, close - previous_close AS price_adjustment,
    valid_from, valid_to, if(valid_to IS NULL, 'CURRENT', 'HISTORICAL') AS status
FROM price_versions
WINDOW w AS (PARTITION BY symbol, date ORDER BY valid_from, scd_id)
