SELECT * FROM minute_bars
WHERE ts IS NOT NULL AND $has_sound_values
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY (received_at, volume, close, high, low, open) DESC) = 1
