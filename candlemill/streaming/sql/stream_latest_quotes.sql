SELECT symbol, last(trade_id ORDER BY ts, trade_id) AS last_trade_id, max(ts) AS last_ts,
    last(price ORDER BY ts, trade_id) AS last_price, first(price ORDER BY ts, trade_id) AS day_open,
    max(price) AS day_high, min(price) AS day_low, sum(qty)::BIGINT AS day_qty,
    100 * (last_price - day_open) / day_open AS day_return_pct
FROM (FROM $sound_trades QUALIFY ts::DATE = max(ts::DATE) OVER (PARTITION BY symbol))
GROUP BY symbol
