-- New ids are digests, so ids are left out.
WITH signals AS (
    SELECT * EXCLUDE (transformed_at) FROM $rsi_signals WHERE symbol IS NOT NULL AND rsi_signal <> 'Neutral'
),
stored AS (
    SELECT v.* EXCLUDE (scd_id, valid_to),
        CASE
            WHEN v.valid_to IS NOT NULL OR v.symbol IS NULL THEN v.valid_to
            WHEN v.rsi_signal = s.rsi_signal AND (v.rsi_14 = s.rsi_14 OR abs(v.rsi_14 - s.rsi_14) < 1e-9) THEN NULL
            ELSE $run_ts
        END AS valid_to
    FROM signal_versions v LEFT JOIN signals s ON v.symbol = s.symbol AND v.date = s.date
)
SELECT * FROM stored
UNION ALL
SELECT *, $run_ts, $run_ts, NULL FROM signals ANTI JOIN (FROM stored WHERE valid_to IS NULL) USING (symbol, date)
