SELECT symbol, date, typical_price,
    sum(typical_price * volume) OVER recent / nullif(sum(volume) OVER recent, 0) AS vwap_20,
    sum(typical_price * volume) OVER this_year / nullif(sum(volume) OVER this_year, 0) AS vwap_ytd
FROM (SELECT *, (high + low + close) / 3 AS typical_price FROM $sound_bars)
WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
    this_year AS (PARTITION BY symbol, year(date) ORDER BY date)
