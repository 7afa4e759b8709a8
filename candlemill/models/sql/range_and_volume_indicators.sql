WITH measured AS (
    SELECT *,
        lag(close) OVER w AS previous,
        list_max([high - low, high - previous, previous - low]) AS true_range,
        min(low) OVER (w ROWS 13 PRECEDING) AS lowest,
        100 * (close - lowest) / nullif(max(high) OVER (w ROWS 13 PRECEDING) - lowest, 0) AS stochastic_k
    FROM $sound_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, close, true_range, avg(true_range) OVER (w ROWS 13 PRECEDING) AS average_true_range,
    stochastic_k, avg(stochastic_k) OVER (w ROWS 2 PRECEDING) AS stochastic_d,
    sum(if(close > previous, volume, 0)) OVER w - sum(if(close < previous, volume, 0)) OVER w AS on_balance_volume
FROM measured
WINDOW w AS (PARTITION BY symbol ORDER BY date)
