WITH signals AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month_start, rsi_signal AS seen,
        rsi_signal IS DISTINCT FROM lag(rsi_signal) OVER (PARTITION BY symbol ORDER BY date) AS is_entry
    FROM $sound_indicators
),
months AS (
    SELECT month_start, rsi_signal,
        count(*) FILTER (seen = rsi_signal) AS bars,
        count(DISTINCT symbol) FILTER (seen = rsi_signal) AS symbols,
        count(*) FILTER (seen = rsi_signal AND is_entry) AS entries,
        avg((seen = rsi_signal)::DOUBLE) AS bar_share
    FROM (SELECT *, unnest(['Overbought', 'Oversold', 'Neutral']) AS rsi_signal FROM signals)
    GROUP BY ALL
)
SELECT m.*, m.entries - earlier.entries AS entries_change
FROM months m
LEFT JOIN months earlier ON earlier.rsi_signal = m.rsi_signal AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
