WITH sendings AS (
    SELECT * RENAME (received_at AS valid_from) FROM minute_bars
    WHERE ts IS NOT NULL AND $has_sound_values
    QUALIFY row_number() OVER (PARTITION BY symbol, ts, received_at ORDER BY (volume, close, high, low, open) DESC) = 1
),
changes AS (
    SELECT * FROM sendings
    QUALIFY [close, volume, high, low] IS DISTINCT FROM lag([close, volume, high, low])
        OVER (PARTITION BY symbol, ts ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY symbol, ts ORDER BY valid_from) AS valid_to FROM changes
