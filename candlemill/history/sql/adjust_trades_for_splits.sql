WITH versions AS (SELECT *, 0 AS origin FROM price_versions UNION ALL BY NAME SELECT * FROM $loaded_versions)
SELECT trade_id, t.symbol, ts, price, qty, count(factor) AS restatements,
    coalesce(product(factor), 1) AS price_factor, coalesce(product(factor) FILTER (is_split), 1) AS split_factor,
    price * price_factor AS adjusted_price, qty / split_factor AS adjusted_qty
FROM $sound_trades t LEFT JOIN $restatements_of_versions r ON t.symbol = r.symbol AND ts::DATE < restated_at::DATE
GROUP BY trade_id, t.symbol, ts, price, qty
