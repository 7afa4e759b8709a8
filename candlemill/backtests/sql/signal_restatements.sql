WITH bars AS (SELECT *, {'run': run_ts, 'symbol': symbol} AS series, date AS step FROM $sound_bars_by_load)
SELECT symbol, date, count(*) AS loads, count(*) FILTER (flipped) AS flips,
    min(run_ts) FILTER (flipped) AS first_flip_at,
    arg_min(rsi_signal, run_ts) AS first_signal, arg_max(rsi_signal, run_ts) AS last_signal,
    arg_min(rsi_14, run_ts) AS first_rsi, arg_max(rsi_14, run_ts) AS last_rsi
FROM (
    SELECT *, rsi_signal <> lag(rsi_signal) OVER (PARTITION BY symbol, date ORDER BY run_ts) AS flipped
    FROM $indicators_of_bars
)
GROUP BY symbol, date
HAVING flips > 0
