SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0 AND qty > 0
