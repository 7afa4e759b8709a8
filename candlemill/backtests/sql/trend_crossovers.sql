WITH pairs AS (
    SELECT symbol, date, close, unnest([7, 50]) AS fast, unnest([20, 200]) AS slow,
        unnest([sma_7, sma_50]) AS fast_sma, unnest([sma_20, sma_200]) AS slow_sma
    FROM $sound_indicators
),
crossings AS (
    SELECT symbol, fast, date, slow, if(fast_sma > slow_sma, 'Bullish', 'Bearish') AS trend_signal,
        close, fast_sma, slow_sma
    FROM pairs
    WHERE abs(fast_sma - slow_sma) >= 1e-9 * greatest(fast_sma, slow_sma)
    QUALIFY trend_signal <> lag(trend_signal) OVER (PARTITION BY symbol, fast ORDER BY date)
)
SELECT *, lag(date) OVER (PARTITION BY symbol, fast ORDER BY date) AS previous_cross_date FROM crossings
