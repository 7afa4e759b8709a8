WITH lists AS (
    SELECT *, [s FOR s IN [trim(e, E' \t\r\n') FOR e IN string_split(symbols, ',')] IF s <> ''] AS entries
    FROM load_requests
)
SELECT request_id, symbol, run_ts, time_period, bar_interval,
    list_position(entries, symbol) AS list_position,
    len([e FOR e IN entries IF e = symbol])::INTEGER AS times_listed,
    length(symbol) > 10 AS too_long
FROM (SELECT *, unnest(list_distinct(entries)) AS symbol FROM lists)
