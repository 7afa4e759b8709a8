SELECT symbol, date, open, high, low, close, volume
FROM $requested_symbols
JOIN $used_replies USING (request_id, symbol)
JOIN $flatten_wide_frames USING (reply_id, symbol)
WHERE run_ts = (SELECT max(run_ts) FROM load_requests)
    AND NOT too_long AND date IS NOT NULL AND list_count([open, high, low, close, volume]) = 5
