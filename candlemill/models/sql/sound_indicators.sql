WITH bars AS (SELECT *, symbol AS series, date AS step FROM $sound_bars)
SELECT * FROM $indicators_of_bars
