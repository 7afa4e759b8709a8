WITH indicators AS $staged_indicators,
tables(table_name, layer) AS (
    VALUES ('raw_prices', 'raw'), ('staged_prices', 'staging'), ('moving_averages', 'analytics'),
        ('rsi_signals', 'analytics'), ('technical_indicators', 'analytics'),
        ('price_history', 'snapshots'), ('signal_history', 'snapshots')
),
contents(name, symbol, date, is_open) AS (
    SELECT 'raw_prices', symbol, date, false FROM raw_prices
    UNION ALL SELECT 'staged_prices', symbol, date, false FROM $stage_prices
    UNION ALL SELECT unnest(['moving_averages', 'rsi_signals', 'technical_indicators']), symbol, date, false
        FROM indicators
    UNION ALL SELECT 'price_history', symbol, date, valid_to IS NULL FROM $merge_price_history
    UNION ALL SELECT 'signal_history', symbol, date, true
        FROM indicators WHERE symbol IS NOT NULL AND rsi_signal <> 'Neutral'
)
SELECT table_name, layer, count(name) AS row_count, count(DISTINCT symbol) AS symbol_count,
    min(date) AS first_date, max(date) AS last_date,
    if(layer = 'snapshots', count(*) FILTER (is_open), NULL) AS open_versions,
    if(layer IN ('raw', 'staging'), (count(symbol) < count(name))::INT + (count(date) < count(name))::INT, 0)
        AS failed_tests
FROM tables LEFT JOIN contents ON name = table_name
GROUP BY table_name, layer
