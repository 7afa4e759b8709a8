WITH period AS (SELECT date FROM trading_days WHERE date <= $run_ts::DATE ORDER BY date DESC LIMIT 180)
SELECT * FROM raw_prices WHERE date BETWEEN (SELECT min(date) FROM period) AND $run_ts::DATE
