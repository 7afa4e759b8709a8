SELECT symbol, valid_from AS restated_at, count(DISTINCT date) AS bars_restated,
    min(date) AS first_date, max(date) AS last_date, median(close / previous_close) AS factor,
    if(factor <= 0.8 + 0.8e-9, 'split', if(factor >= 1.25 - 1.25e-9, 'reverse_split', 'adjustment')) AS kind
FROM $usable_closes
WHERE close <> previous_close
GROUP BY symbol, valid_from
HAVING bars_restated >= 10
