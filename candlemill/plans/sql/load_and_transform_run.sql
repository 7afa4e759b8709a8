WITH raw_prices AS $load_raw_prices
SELECT * REPLACE ((SELECT max(run_ts) FROM load_requests) AS created_at) FROM $technical_indicators
