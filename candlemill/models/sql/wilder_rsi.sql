WITH changes AS (
    SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS change FROM $sound_bars
),
moves AS (
    SELECT *, list(greatest(change, 0)) OVER w AS rises, list(greatest(-change, 0)) OVER w AS falls
    FROM changes
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
smoothed AS (
    SELECT symbol, date, close,
        if(len(rises) < 15, NULL,
            list_reduce([list_avg(rises[2:15])] || rises[16:], lambda mean, x: (13 * mean + x) / 14)) AS avg_gain,
        if(len(falls) < 15, NULL,
            list_reduce([list_avg(falls[2:15])] || falls[16:], lambda mean, x: (13 * mean + x) / 14)) AS avg_loss
    FROM moves
)
SELECT smoothed.*,
    if(avg_loss = 0, 100, 100 - 100 / (1 + avg_gain / avg_loss)) AS rsi_wilder,
    CASE
        WHEN rsi_wilder >= 70 - 70e-9 THEN 'Overbought'
        WHEN rsi_wilder <= 30 + 30e-9 THEN 'Oversold'
        WHEN rsi_wilder IS NOT NULL THEN 'Neutral'
    END AS rsi_signal,
    plain.rsi_14
FROM smoothed JOIN $sound_indicators plain USING (symbol, date)
