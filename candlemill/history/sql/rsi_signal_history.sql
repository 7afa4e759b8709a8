WITH bars AS (SELECT *, {'run': run_no, 'symbol': symbol} AS series, date AS step FROM $staged_bars_by_load),
marked AS (
    SELECT *,
        (lag(run_no) OVER w = run_no - 1 AND abs(lag(rsi_14) OVER w - rsi_14) < 1e-9
            OR lag(run_no) OVER w = run_no - 1 AND lag(rsi_14) OVER w = rsi_14) IS NOT TRUE AS starts
    FROM $indicators_of_bars
    WHERE rsi_signal <> 'Neutral'
    WINDOW w AS (PARTITION BY symbol, date ORDER BY run_no)
),
grouped AS (SELECT *, count_if(starts) OVER (PARTITION BY symbol, date ORDER BY run_no) AS version FROM marked),
spans AS (SELECT *, max(run_no) OVER (PARTITION BY symbol, date, version) AS last_run FROM grouped)
SELECT symbol, date, close, price_change, rsi_14, rsi_signal, s.run_ts AS valid_from, closing.run_ts AS valid_to,
    if(closing.run_ts IS NULL, 'CURRENT', 'HISTORICAL') AS status
FROM spans s LEFT JOIN $numbered_runs closing ON closing.run_no = s.last_run + 1
WHERE starts
