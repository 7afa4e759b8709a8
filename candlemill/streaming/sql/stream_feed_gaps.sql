WITH heard AS (
    SELECT DISTINCT symbol, date, ts
    FROM minute_bars JOIN trading_days ON date = ts::DATE AND ts >= session_open AND ts < session_close
    WHERE $has_sound_values AND received_at <= ts + INTERVAL 10 MINUTE
)
SELECT symbol, ts AS last_ts, lead(ts) OVER (PARTITION BY symbol, date ORDER BY ts) AS next_ts,
    (epoch_us(next_ts) - epoch_us(ts)) / 60e6 AS silent_minutes
FROM heard
QUALIFY silent_minutes > 2
