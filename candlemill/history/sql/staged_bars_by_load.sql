SELECT * FROM price_loads JOIN $numbered_runs USING (run_ts)
WHERE symbol IS NOT NULL AND $passes_staging
QUALIFY row_number() OVER (PARTITION BY run_ts, symbol, date ORDER BY (volume, close, high, low, open) DESC) = 1
