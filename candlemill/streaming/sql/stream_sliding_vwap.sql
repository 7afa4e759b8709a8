SELECT symbol, span_start, span_start + INTERVAL 15 MINUTE AS span_end, count(*) AS trade_count,
    sum(qty)::BIGINT AS total_qty, sum(price * qty) / sum(qty) AS vwap
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5, 10])) AS span_start FROM $sound_trades)
WHERE received_at <= ts + INTERVAL 10 MINUTE
GROUP BY ALL
