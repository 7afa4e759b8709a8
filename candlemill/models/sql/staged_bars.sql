SELECT * FROM raw_prices
WHERE $passes_staging
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY (volume, close, high, low, open) DESC) = 1
