WITH starts AS (SELECT valid_from::DATE AS run_date, count(*) AS n FROM price_versions GROUP BY 1),
ends AS (SELECT valid_to::DATE AS run_date, count(*) AS n FROM price_versions WHERE valid_to IS NOT NULL GROUP BY 1)
SELECT run_date, coalesce(starts.n, 0) AS opened, coalesce(ends.n, 0) AS closed,
    (sum(opened) OVER (ORDER BY run_date))::BIGINT AS stored_total,
    (sum(opened - closed) OVER (ORDER BY run_date))::BIGINT AS open_total
FROM starts FULL JOIN ends USING (run_date)
