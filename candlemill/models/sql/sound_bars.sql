SELECT * FROM raw_prices
WHERE symbol IS NOT NULL AND date IS NOT NULL AND $has_sound_values
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY (volume, close, high, low, open) DESC) = 1
