SELECT *, high - low AS daily_range, (close - open) / open * 100 AS daily_return_pct, $run_ts AS loaded_at
FROM raw_prices
WHERE $passes_staging
