-- Ids are digests and are left out.
SELECT *, high - low AS daily_range, (close - open) / open * 100 AS daily_return_pct,
    $run_ts AS loaded_at, $run_ts AS updated_at, $run_ts AS valid_from, NULL::TIMESTAMP AS valid_to
FROM $staged_bars
WHERE symbol IS NOT NULL
