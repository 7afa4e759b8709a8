WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS bar_no FROM $sound_bars),
flat AS (
    SELECT *, bar_no - row_number() OVER (PARTITION BY symbol, close ORDER BY date) AS island
    FROM numbered
    WHERE open = close AND high = close AND low = close
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS bars, close AS price,
    if(sum(volume) = 0, 'halt', 'frozen') AS kind
FROM flat
GROUP BY symbol, close, island
HAVING count(*) >= 3
