SELECT symbol, count(*) AS days,
    if(min(market) < max(market), regr_slope(own, market), NULL) AS beta,
    if(min(market) < max(market) AND min(own) < max(own), corr(own, market), NULL) AS correlation
FROM (SELECT symbol, clipped_return AS own, avg(clipped_return) OVER (PARTITION BY date) AS market FROM $daily_returns)
GROUP BY symbol
HAVING count(*) >= 20
