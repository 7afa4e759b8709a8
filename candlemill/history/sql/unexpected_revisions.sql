WITH usable AS $usable_closes,
revisions AS (
    SELECT *, 100 * (close - previous_close) / previous_close AS change_pct,
        count(DISTINCT date) OVER (PARTITION BY symbol, valid_from) AS dates
    FROM usable
    WHERE close <> previous_close
)
SELECT scd_id, symbol, date, valid_from, close, previous_close, change_pct,
    EXISTS (
        FROM usable u
        WHERE u.symbol = r.symbol AND u.date = r.date AND u.close = r.previous_close AND u.version_no > r.version_no
    ) AS undone
FROM revisions r
WHERE abs(change_pct) > 2 + 2e-9 AND dates < 10
