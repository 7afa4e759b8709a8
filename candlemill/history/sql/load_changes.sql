WITH bars AS (
    SELECT run_no, symbol, date, open, [close, volume, high, low] AS state
    FROM $sound_bars_by_load JOIN $numbered_runs USING (run_ts)
)
SELECT run_ts, symbol,
    count(*) FILTER (earlier.state IS NULL) AS added,
    count(*) FILTER (later.state IS NULL) AS removed,
    count(*) FILTER (later.state <> earlier.state) AS changed,
    count(*) FILTER (later.state = earlier.state AND later.open <> earlier.open) AS open_only,
    count(*) FILTER (later.state = earlier.state AND later.open = earlier.open) AS unchanged
FROM bars later
FULL JOIN (SELECT * REPLACE (run_no + 1 AS run_no) FROM bars) earlier USING (run_no, symbol, date)
JOIN $numbered_runs USING (run_no)
GROUP BY ALL
