SELECT trade_id, symbol, ts, price, known.date AS known_date, known.close AS known_close, known.scd_id AS scd_id,
    100 * (price - known.close) / known.close AS change_pct
FROM (
    SELECT t.trade_id, t.symbol, t.ts, t.price,
        max({'date': v.date, 'since': v.valid_from, 'scd_id': v.scd_id, 'close': v.close}) AS known
    FROM $sound_trades t
    LEFT JOIN $usable_closes v ON v.symbol = t.symbol AND v.date < t.ts::DATE
        AND v.valid_from <= t.ts AND coalesce(v.valid_to, 'infinity') > t.ts
    GROUP BY ALL
)
