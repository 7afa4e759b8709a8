WITH delays AS (
    SELECT trade_id, date_trunc('hour', ts) AS hour_start, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay,
        count(*) AS copies
    FROM trades
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start, sum(copies)::BIGINT AS deliveries, count(*) AS trade_count,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 60) AS over_1m,
    count(*) FILTER (delay > 600) AS over_10m,
    count(*) FILTER (delay > 3600) AS over_1h,
    max(delay) AS max_delay,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay
FROM delays
GROUP BY hour_start
