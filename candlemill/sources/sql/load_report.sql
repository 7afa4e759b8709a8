WITH tried AS (
    SELECT request_id, symbol, max(attempt) AS last_attempt FROM vendor_replies WHERE attempt IN (1, 2) GROUP BY ALL
),
used AS (
    SELECT *, [c.field FOR c IN frame_header IF coalesce(c.ticker, symbol) = symbol] AS fields FROM $used_replies
)
SELECT request_id, symbol, run_ts,
    CASE
        WHEN last_attempt IS NULL THEN 'no_reply'
        WHEN reply_id IS NULL THEN 'failed'
        WHEN coalesce(len(frame_rows), 0) = 0 THEN 'no_data'
        WHEN list_has_all(fields, ['Open', 'High', 'Low', 'Close', 'Volume']) THEN 'delivered'
        ELSE 'bad_header'
    END AS outcome,
    coalesce(attempt, last_attempt, 0) AS attempts,
    if(outcome = 'delivered', len(frame_rows), 0) AS rows_delivered
FROM $requested_symbols
LEFT JOIN tried USING (request_id, symbol)
LEFT JOIN used USING (request_id, symbol)
