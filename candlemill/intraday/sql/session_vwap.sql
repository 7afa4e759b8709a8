SELECT trade_id, symbol, ts, price, (sum(qty) OVER w)::BIGINT AS running_qty,
    sum(price * qty) OVER w / sum(qty) OVER w AS vwap
FROM $sound_trades JOIN trading_days ON date = ts::DATE AND ts >= session_open AND ts < session_close
WINDOW w AS (PARTITION BY symbol, date ORDER BY ts, trade_id)
