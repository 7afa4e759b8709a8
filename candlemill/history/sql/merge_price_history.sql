-- Ids are digests and are left out.
WITH bars AS (SELECT * FROM $staged_bars WHERE symbol IS NOT NULL),
stored AS (
    SELECT v.* EXCLUDE (scd_id, valid_to),
        CASE
            WHEN v.valid_to IS NOT NULL OR v.symbol IS NULL THEN v.valid_to
            WHEN v.close = b.close AND v.volume = b.volume AND v.high = b.high AND v.low = b.low THEN NULL
            ELSE $run_ts
        END AS valid_to
    FROM price_versions v LEFT JOIN bars b ON v.symbol = b.symbol AND v.date = b.date
)
SELECT * FROM stored
UNION ALL
SELECT *, $run_ts, $run_ts, NULL FROM bars ANTI JOIN (FROM stored WHERE valid_to IS NULL) USING (symbol, date)
