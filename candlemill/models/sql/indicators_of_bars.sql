-- Reads the caller's `bars`, whose column `series` groups the rows and whose column `step` orders them.
WITH trailing_values AS (
    SELECT *,
        row_number() OVER w AS bar_no,
        list_reverse(list(close) OVER (w ROWS 199 PRECEDING)) AS closes,
        avg(volume) OVER (w ROWS 19 PRECEDING) AS avg_volume_20
    FROM bars
    WINDOW w AS (PARTITION BY series ORDER BY step)
),
measured AS (
    SELECT * EXCLUDE (closes),
        high - low AS daily_range,
        (close - open) / open * 100 AS daily_return_pct,
        close - closes[2] AS price_change,
        list_avg(closes[:7]) AS sma_7,
        list_avg(closes[:12]) AS ema_12,
        list_avg(closes[:20]) AS sma_20,
        list_avg(closes[:26]) AS ema_26,
        list_avg(closes[:50]) AS sma_50,
        list_avg(closes) AS sma_200,
        list_sum([greatest(closes[i] - closes[i + 1], 0) FOR i IN range(1, 15)]) AS rises,
        -list_sum([least(closes[i] - closes[i + 1], 0) FOR i IN range(1, 15)]) AS falls
    FROM trailing_values
)
SELECT *,
    ema_12 - ema_26 AS macd,
    if(falls = 0, 100, 100 - 100 / (1 + rises / falls)) AS rsi_14,
    if(rsi_14 >= 70 - 70e-9, 'Overbought', if(rsi_14 <= 30 + 30e-9, 'Oversold', 'Neutral')) AS rsi_signal,
    if(sma_7 > sma_20 * (1 + 1e-9), 'Bullish', if(sma_20 > sma_7 * (1 + 1e-9), 'Bearish', 'Neutral')) AS trend_signal,
    if(volume > avg_volume_20 * (1 + 1e-9), 'High Volume', 'Normal Volume') AS volume_signal
FROM measured
