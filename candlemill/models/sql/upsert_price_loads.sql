WITH sightings AS (
    SELECT *,
        [open, high, low, close, volume] IS DISTINCT FROM lag([open, high, low, close, volume])
            OVER (PARTITION BY symbol, date ORDER BY run_ts NULLS FIRST) AS is_change
    FROM (SELECT * FROM $sound_bars UNION ALL BY NAME SELECT * FROM $sound_bars_by_load)
)
SELECT symbol, date, open, high, low, close, volume,
    max(run_ts) FILTER (is_change) OVER (PARTITION BY symbol, date) AS changed_at
FROM sightings
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY run_ts DESC NULLS LAST) = 1
