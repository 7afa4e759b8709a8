WITH replies AS (SELECT * FROM vendor_replies WHERE error_text IS NULL),
places AS (
    SELECT reply_id, coalesce(heading.ticker, symbol) AS symbol,
        min(place) FILTER (heading.field = 'Open') AS open,
        min(place) FILTER (heading.field = 'High') AS high,
        min(place) FILTER (heading.field = 'Low') AS low,
        min(place) FILTER (heading.field = 'Close') AS close,
        min(place) FILTER (heading.field = 'Volume') AS volume
    FROM (SELECT *, unnest(frame_header) AS heading, generate_subscripts(frame_header, 1) AS place FROM replies)
    GROUP BY 1, 2
),
lines AS (
    SELECT reply_id, row_no::INTEGER AS row_no, line.index_text[:10] AS day, line.cells AS cells
    FROM (SELECT reply_id, unnest(frame_rows) AS line, generate_subscripts(frame_rows, 1) AS row_no FROM replies)
)
SELECT reply_id, row_no, symbol, $parsed_day AS date,
    cells[open] AS open, cells[high] AS high, cells[low] AS low, cells[close] AS close, cells[volume] AS volume
FROM lines JOIN places USING (reply_id)
