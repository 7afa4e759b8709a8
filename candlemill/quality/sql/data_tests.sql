WITH staged AS $stage_prices,
results(table_name, test_name, column_name, rows_checked, failures) AS (
    SELECT 'raw', 'not_null', 'symbol', count(*), count(*) - count(symbol) FROM raw_prices
    UNION ALL SELECT 'raw', 'not_null', 'date', count(*), count(*) - count(date) FROM raw_prices
    UNION ALL SELECT 'staged', 'not_null', 'symbol', count(*), count(*) - count(symbol) FROM staged
    UNION ALL SELECT 'staged', 'not_null', 'date', count(*), count(*) - count(date) FROM staged
    UNION ALL SELECT 'staged', 'not_null', 'close', count(*), count(*) - count(close) FROM staged
    UNION ALL SELECT 'raw', 'non_empty', '*', count(*), (count(*) = 0)::BIGINT FROM raw_prices
    UNION ALL SELECT 'raw', 'unique', 'symbol,date', coalesce(sum(n), 0)::BIGINT, count(symbol || date) FILTER (n > 1)
        FROM (SELECT symbol, date, count(*) AS n FROM raw_prices GROUP BY ALL)
    UNION ALL SELECT 'staged', 'unique', 'symbol,date', coalesce(sum(n), 0)::BIGINT, count(symbol) FILTER (n > 1)
        FROM (SELECT symbol, date, count(*) AS n FROM staged GROUP BY ALL)
)
SELECT *, failures = 0 AS passed FROM results
