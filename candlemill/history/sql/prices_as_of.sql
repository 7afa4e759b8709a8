SELECT as_of, symbol, date, open, high, low, close, volume, scd_id, valid_from
FROM (SELECT unnest(['2024-07-01', '2025-01-01', '2025-06-01']::TIMESTAMP[]) AS as_of, * FROM price_versions)
WHERE symbol IS NOT NULL AND valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)
QUALIFY row_number() OVER (PARTITION BY as_of, symbol, date ORDER BY valid_from DESC, scd_id DESC) = 1
