SELECT 'raw_prices' AS table_name, 'raw' AS layer, count(*) AS row_count, 7 AS column_count,
    count(DISTINCT symbol) AS symbol_count, 0::BIGINT AS rows_differing
FROM raw_prices
UNION ALL SELECT 'price_versions', 'snapshots', count(*), 11, count(DISTINCT symbol), 0 FROM price_versions
UNION ALL SELECT 'minute_bars', 'intraday', count(*), 8, count(DISTINCT symbol), 0 FROM minute_bars
