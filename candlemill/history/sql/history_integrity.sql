WITH keyed AS (
    SELECT *, lead(scd_id) OVER w AS next_id, lead(valid_from) OVER w AS next_from
    FROM price_versions
    WHERE symbol IS NOT NULL
    WINDOW w AS (PARTITION BY symbol, date ORDER BY valid_from, scd_id)
)
SELECT scd_id, 'overlap' AS rule_name, symbol, date, next_id AS next_scd_id FROM keyed WHERE valid_to > next_from
UNION ALL SELECT scd_id, 'left_open', symbol, date, next_id FROM keyed WHERE valid_to IS NULL AND next_id IS NOT NULL
UNION ALL SELECT scd_id, 'bad_interval', symbol, date, NULL FROM keyed WHERE valid_to <= valid_from
UNION ALL SELECT scd_id, 'null_key', symbol, date, NULL FROM price_versions WHERE symbol IS NULL
