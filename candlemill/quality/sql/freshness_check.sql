WITH newest AS (
    SELECT symbol, max(date) FILTER (date <= $run_ts::DATE AND $has_sound_values) AS last_date
    FROM raw_prices
    WHERE symbol IS NOT NULL
    GROUP BY symbol
)
SELECT symbol, last_date, if(last_date IS NULL, NULL, count(date))::INTEGER AS days_behind,
    last_date IS NOT NULL AND count(date) = 0 AS is_fresh
FROM newest LEFT JOIN trading_days ON date > last_date AND date <= $run_ts::DATE
GROUP BY symbol, last_date
