SELECT *, avg(first_close) OVER w AS first_sma_20, avg(last_close) OVER w AS last_sma_20,
    last_sma_20 / first_sma_20 AS sma_ratio
FROM (
    SELECT symbol, date, count(*) AS versions,
        arg_min(close, version_no) AS first_close, arg_max(close, version_no) AS last_close
    FROM $usable_closes
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
