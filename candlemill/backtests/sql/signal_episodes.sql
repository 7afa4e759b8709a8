SELECT symbol, min(date) AS start_date, rsi_signal, max(date) AS end_date,
    last(next_date ORDER BY date) AS exit_date, count(*) AS bars,
    if(rsi_signal = 'Overbought', max(rsi_14), min(rsi_14)) AS extreme_rsi,
    100 * (arg_max(close, date) - arg_min(close, date)) / arg_min(close, date) AS return_pct
FROM (
    SELECT *, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date,
        bar_no - row_number() OVER (PARTITION BY symbol, rsi_signal ORDER BY date) AS island
    FROM $sound_indicators
)
WHERE rsi_signal <> 'Neutral'
GROUP BY symbol, rsi_signal, island
