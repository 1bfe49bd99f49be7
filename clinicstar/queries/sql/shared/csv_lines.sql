-- The delivered lines that are not blank, split into fields, each with its file's header.
split_lines AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM feed_lines JOIN required_columns USING (feed)
    WHERE NOT regexp_full_match(line_text, '[ \t]*')
),
headed_lines AS (
    SELECT *, first(fields) OVER in_file AS names, row_number() OVER in_file = 1 AS is_header
    FROM split_lines
    WINDOW in_file AS (PARTITION BY feed, file_name ORDER BY line_no)
)
