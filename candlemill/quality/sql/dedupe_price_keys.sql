SELECT * EXCLUDE (n), (sum(n) OVER w)::BIGINT AS copies, count(*) OVER w > 1 AS conflicting
FROM (SELECT *, count(*) AS n FROM raw_prices WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY symbol, date)
QUALIFY row_number() OVER (w ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST,
    low DESC NULLS LAST, open DESC NULLS LAST) = 1
