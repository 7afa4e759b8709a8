-- Ids are digests and are left out.
WITH marked AS (
    SELECT *,
        [run_no - 1, close, volume, high, low] IS DISTINCT FROM lag([run_no, close, volume, high, low])
            OVER (PARTITION BY symbol, date ORDER BY run_no) AS starts
    FROM $staged_bars_by_load
),
grouped AS (SELECT *, count_if(starts) OVER (PARTITION BY symbol, date ORDER BY run_no) AS version FROM marked),
spans AS (SELECT *, max(run_no) OVER (PARTITION BY symbol, date, version) AS last_run FROM grouped)
SELECT symbol, date, open, high, low, close, volume,
    high - low AS daily_range, (close - open) / open * 100 AS daily_return_pct,
    s.run_ts AS loaded_at, s.run_ts AS updated_at, s.run_ts AS valid_from, closing.run_ts AS valid_to
FROM spans s LEFT JOIN $numbered_runs closing ON closing.run_no = s.last_run + 1
WHERE starts
