SELECT symbol, bar_interval, time_bucket(to_minutes(width), ts) AS bar_start,
    first(price ORDER BY ts, trade_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, trade_id) AS close, sum(qty)::DOUBLE AS volume, count(*) AS trade_count,
    sum(price * qty) / sum(qty) AS vwap
FROM (SELECT *, unnest(['1m', '5m', '1h', '1d']) AS bar_interval, unnest([1, 5, 60, 1440]) AS width FROM $sound_trades)
GROUP BY ALL
