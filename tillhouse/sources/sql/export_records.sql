-- The fields of every export line; null unless the line is six well-formed fields.
SELECT
    line_id,
    file_name,
    CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){5}') THEN [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM csv_lines
WHERE line_no <> 1 AND line_text <> ''
