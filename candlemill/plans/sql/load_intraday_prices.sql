WITH lines AS (
    SELECT symbol, bar_interval, open, high, low, close, volume, frame_rows[row_no].index_text AS written
    FROM (WITH load_requests AS (FROM intraday_requests) FROM $requested_symbols)
    JOIN (WITH vendor_replies AS (FROM intraday_replies) FROM $used_replies) USING (request_id, symbol)
    JOIN (WITH vendor_replies AS (FROM intraday_replies) FROM $flatten_wide_frames) USING (reply_id, symbol)
    WHERE run_ts = (SELECT max(run_ts) FROM intraday_requests)
        AND NOT too_long AND bar_interval IN ('1m', '5m', '1h') AND $has_sound_values
),
timed AS (
    SELECT *,
        coalesce(try_cast(written[21:22] AS INTEGER) * 60 + try_cast(written[24:25] AS INTEGER), 0) AS ahead,
        try_strptime(written[:19], '%Y-%m-%d %H:%M:%S') - to_minutes(if(written[20] = '-', -ahead, ahead)) AS ts
    FROM lines
    WHERE regexp_full_match(written, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d([+-]\d\d:[0-5]\d)?') AND written >= '0001'
),
kept AS (
    SELECT symbol, bar_interval, ts, open, high, low, close, volume, 1::BIGINT AS bars
    FROM timed
    WHERE ts IS NOT NULL AND ahead <= 18 * 60
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, ts ORDER BY (volume, close, high, low, open) DESC) = 1
),
finest AS (
    SELECT * FROM kept
    QUALIFY rank() OVER (PARTITION BY symbol, ts::DATE ORDER BY list_position(['1m', '5m', '1h'], bar_interval)) = 1
)
SELECT * FROM kept
UNION ALL
SELECT symbol, '1d', ts::DATE::TIMESTAMP, arg_min(open, ts), max(high), min(low), arg_max(close, ts), sum(volume), count(*)
FROM finest
GROUP BY symbol, ts::DATE
