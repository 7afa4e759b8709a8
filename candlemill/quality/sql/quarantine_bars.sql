SELECT symbol, date, open, high, low, close, volume,
    concat_ws(',',
        if(coalesce(length(symbol), 0) NOT BETWEEN 1 AND 10, 'symbol', NULL),
        if(date IS NULL, 'date', NULL),
        if(list_count(given) < 5, 'missing', NULL),
        if(list_count(f) < list_count(given), 'not_finite', NULL),
        if(f[1] <= 0 OR f[2] <= 0 OR f[3] <= 0 OR f[4] <= 0, 'price', NULL),
        if(f[5] < 0, 'volume', NULL),
        if(f[2] < f[3], 'high_below_low', NULL),
        if(f[1] > f[2] OR f[4] > f[2] OR f[1] < f[3] OR f[4] < f[3], 'outside_range', NULL)
    ) AS reasons,
    $passes_staging IS TRUE AS passes_staging
FROM (SELECT *, [open, high, low, close, volume] AS given, [if(isfinite(x), x, NULL) FOR x IN given] AS f FROM raw_prices)
WHERE reasons <> ''
