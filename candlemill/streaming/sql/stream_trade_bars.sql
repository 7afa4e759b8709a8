SELECT symbol, date_trunc('minute', ts) AS bar_start,
    first(price ORDER BY ts, trade_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, trade_id) AS close, sum(qty)::DOUBLE AS volume, count(*) AS trade_count
FROM $sound_trades
WHERE received_at <= ts + INTERVAL 10 MINUTE
GROUP BY ALL
