WITH split AS (
    SELECT file_name, line_no, [trim(f, E' \t\r') FOR f IN string_split(line, ',')] AS fields, fields[2] AS day
    FROM landing_lines
    WHERE line_no > 1 AND trim(line, E' \t\r') <> ''
),
judged AS (
    SELECT *,
        CASE
            WHEN len(fields) <> 7 THEN 'field_count'
            WHEN length(fields[1]) NOT BETWEEN 1 AND 10 THEN 'symbol'
            WHEN $parsed_day IS NULL THEN 'date'
            WHEN NOT list_bool_and(
                [regexp_full_match(f, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') FOR f IN fields[3:]]
            ) THEN 'number'
        END AS reason
    FROM split
),
typed AS (
    SELECT *, if(reason IS NULL, fields, NULL) AS kept,
        [coalesce(try_cast(f AS DOUBLE), if(f LIKE '-%', '-inf', 'inf')::DOUBLE) FOR f IN kept[3:]] AS numbers
    FROM judged
)
SELECT file_name, line_no, kept[1] AS symbol, kept[2]::DATE AS date,
    numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close, numbers[5] AS volume, reason
FROM typed
