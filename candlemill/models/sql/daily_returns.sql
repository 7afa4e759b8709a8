SELECT *, greatest(-0.2, least(0.2, log_return)) AS clipped_return
FROM (SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY date)) AS log_return FROM $sound_bars)
WHERE log_return IS NOT NULL
