WITH compared AS (
    SELECT symbol, valid_from::DATE - date AS age,
        close <> lag(close) OVER w AS in_close,
        volume <> lag(volume) OVER w AS in_volume,
        high <> lag(high) OVER w OR low <> lag(low) OVER w AS in_range,
        100 * abs(close - lag(close) OVER w) / lag(close) OVER w AS close_pct
    FROM price_versions
    WHERE symbol IS NOT NULL AND least(open, high, low, close) > 0
        AND isfinite(greatest(open, high, low, close)) AND isfinite(volume)
    WINDOW w AS (PARTITION BY symbol, date ORDER BY valid_from, scd_id)
)
SELECT symbol, if(age <= 7, 'week', if(age <= 31, 'month', 'later')) AS age_band, count(*) AS revisions,
    count(*) FILTER (in_close) AS close_changes,
    count(*) FILTER (in_volume) AS volume_changes,
    count(*) FILTER (in_range) AS range_changes,
    avg(close_pct) FILTER (in_close) AS mean_close_pct,
    max(close_pct) FILTER (in_close) AS max_close_pct
FROM compared
WHERE in_close OR in_volume OR in_range
GROUP BY ALL
