WITH versions AS (SELECT * FROM $loaded_versions),
told AS (SELECT symbol, date, max(valid_from) AS told_at FROM versions GROUP BY symbol, date),
factors AS (
    SELECT t.symbol, date, told_at, count(factor) AS restatements,
        coalesce(product(factor), 1) AS price_factor, coalesce(product(factor) FILTER (is_split), 1) AS split_factor
    FROM told t LEFT JOIN $restatements_of_versions r ON t.symbol = r.symbol AND told_at < restated_at
    GROUP BY t.symbol, date, told_at
)
SELECT symbol, date, open * price_factor AS open, high * price_factor AS high, low * price_factor AS low,
    close * price_factor AS close, volume / split_factor AS volume, told_at, restatements, price_factor
FROM $upsert_price_loads JOIN factors USING (symbol, date)
