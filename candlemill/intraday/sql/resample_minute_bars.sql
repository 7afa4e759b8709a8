SELECT symbol, bar_interval, time_bucket(to_minutes(width), ts) AS bar_start,
    arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
    sum(volume) AS volume, count(*) AS minutes
FROM (SELECT *, unnest(['5m', '1h', '1d']) AS bar_interval, unnest([5, 60, 1440]) AS width FROM $latest_minute_bars)
GROUP BY ALL
