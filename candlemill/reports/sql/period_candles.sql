SELECT *, 100 * (close - open) / open AS return_pct, 100 * (close - lag(close) OVER w) / lag(close) OVER w AS change_pct
FROM (
    SELECT symbol, grain, date_trunc(grain, date)::DATE AS period_start, arg_min(open, date) AS open,
        max(high) AS high, min(low) AS low, arg_max(close, date) AS close, sum(volume) AS volume, count(*) AS bars
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM $sound_bars)
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY symbol, grain ORDER BY period_start)
