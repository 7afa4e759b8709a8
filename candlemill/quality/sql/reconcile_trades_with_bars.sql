SELECT symbol, date, count(*) AS trade_count, min(price) AS trade_low, max(price) AS trade_high,
    sum(qty)::BIGINT AS trade_qty, low AS bar_low, high AS bar_high,
    sum((price < low OR price > high)::INTEGER)::BIGINT AS outside_count,
    sum(qty) / nullif(volume, 0) AS volume_share,
    if(low IS NULL, 'no_bar', if(outside_count > 0, 'outside', 'ok')) AS status
FROM (SELECT *, ts::DATE AS date FROM $sound_trades) LEFT JOIN $sound_bars USING (symbol, date)
GROUP BY symbol, date, low, high, volume
