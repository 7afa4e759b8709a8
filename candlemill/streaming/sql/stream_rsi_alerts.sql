WITH bars AS (
    SELECT *, symbol AS series, ts AS step FROM minute_bars
    WHERE ts IS NOT NULL AND $has_sound_values
    QUALIFY (ts <= max(ts) OVER (
        PARTITION BY symbol ORDER BY received_at, ts, close ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
SELECT symbol, ts, close, rsi_14, rsi_signal, lag(rsi_signal) OVER (PARTITION BY symbol ORDER BY ts) AS previous_signal
FROM $indicators_of_bars
QUALIFY bar_no >= 15 AND rsi_signal <> previous_signal
