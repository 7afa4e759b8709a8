WITH bars AS (SELECT *, {'run': run_no, 'symbol': symbol} AS series, date AS step FROM $staged_bars_by_load),
latest AS (
    SELECT run_ts, symbol, date, close, sma_20, rsi_14, rsi_signal, trend_signal, volume_signal
    FROM $indicators_of_bars
    QUALIFY date = max(date) OVER (PARTITION BY run_ts, symbol)
),
trail AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol, date ORDER BY valid_from) AS previous FROM $replay_price_history
),
prices AS (
    SELECT run_ts, symbol,
        count(*) FILTER (valid_to IS NULL OR valid_to > run_ts) AS current_versions,
        count(*) FILTER (valid_to <= run_ts) AS expired_versions,
        count(*) FILTER (valid_from = run_ts AND close <> previous) AS revised_closes,
        arg_max(close, date) FILTER (valid_from < run_ts AND (valid_to IS NULL OR valid_to >= run_ts)) AS known_close
    FROM trail JOIN $numbered_runs ON valid_from <= run_ts
    GROUP BY run_ts, symbol
),
signals AS (
    SELECT run_ts, symbol,
        count(*) FILTER (valid_to IS NULL OR valid_to > run_ts) AS still_open,
        count(*) FILTER (valid_to = run_ts) AS just_closed
    FROM $rsi_signal_history JOIN $numbered_runs ON valid_from <= run_ts
    GROUP BY run_ts, symbol
)
SELECT * EXCLUDE (still_open, just_closed),
    coalesce(still_open, 0) AS current_signals, coalesce(just_closed, 0) AS signals_closed
FROM latest JOIN prices USING (run_ts, symbol) LEFT JOIN signals USING (run_ts, symbol)
