SELECT symbol, isodow(date)::INTEGER AS day_of_week, count(*) AS bars, avg(volume) AS avg_volume,
    avg(volume) / nullif(any_value(overall), 0) AS relative_volume
FROM (SELECT *, avg(volume) OVER (PARTITION BY symbol) AS overall FROM $sound_bars)
GROUP BY ALL
