SELECT scd_id, symbol, date, close, volume, valid_from, updated_at FROM price_versions WHERE valid_to IS NULL
