WITH sound AS (SELECT * FROM price_versions WHERE symbol IS NOT NULL AND (valid_to <= valid_from) IS NOT TRUE),
cut AS (
    SELECT v.* REPLACE (least(v.valid_to, (
        SELECT min(later.valid_from) FROM sound later
        WHERE later.symbol = v.symbol AND later.date = v.date
            AND (later.valid_from, later.scd_id) > (v.valid_from, v.scd_id)
    )) AS valid_to)
    FROM sound v
)
SELECT * FROM cut WHERE valid_to IS DISTINCT FROM valid_from
