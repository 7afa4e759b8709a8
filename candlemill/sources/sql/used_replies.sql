SELECT * FROM vendor_replies
WHERE error_text IS NULL AND attempt IN (1, 2)
QUALIFY row_number() OVER (PARTITION BY request_id, symbol ORDER BY attempt, reply_id) = 1
