SELECT scd_id, symbol, date, close, valid_from, valid_to, (valid_to::DATE - valid_from::DATE)::INTEGER AS days_valid
FROM price_versions
WHERE valid_to IS NOT NULL
