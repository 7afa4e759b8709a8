SELECT trade_id, symbol, ts, price, row_number() OVER w AS trade_no, price - lag(price) OVER w AS price_change,
    avg(price) OVER (w ROWS 19 PRECEDING) AS sma_20, avg(price) OVER (w ROWS 199 PRECEDING) AS sma_200
FROM $sound_trades
WINDOW w AS (PARTITION BY symbol ORDER BY ts, trade_id)
