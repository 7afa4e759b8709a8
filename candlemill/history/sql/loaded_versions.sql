SELECT *, $run_ts AS valid_from, 1 AS origin, '' AS scd_id FROM $sound_bars
UNION ALL BY NAME
SELECT * EXCLUDE (run_ts), run_ts AS valid_from, 2 AS origin, '' AS scd_id FROM $sound_bars_by_load
