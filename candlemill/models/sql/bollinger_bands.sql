SELECT *,
    CASE
        WHEN close > upper_band * (1 + 1e-9) THEN 'Above'
        WHEN close * (1 + 1e-9) < lower_band THEN 'Below'
        WHEN upper_band IS NOT NULL THEN 'Inside'
    END AS band_position
FROM (
    SELECT symbol, date, close,
        avg(close) OVER w AS sma_20,
        avg(close) OVER w + 2 * stddev_samp(close) OVER w AS upper_band,
        avg(close) OVER w - 2 * stddev_samp(close) OVER w AS lower_band
    FROM $sound_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
)
