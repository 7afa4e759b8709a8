SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS run_no FROM price_loads GROUP BY run_ts
