WITH files AS (
    SELECT DISTINCT feed, file_name, required FROM feed_lines JOIN required_columns USING (feed)
),
compared AS (
    SELECT
        feed, file_name,
        list_filter(f.required, lambda name: name NOT IN coalesce(names, [])) AS lacking,
        list_filter(coalesce(names, []), lambda name: name <> '' AND name NOT IN f.required) AS extra
    FROM files f LEFT JOIN (FROM headed_lines WHERE is_header) USING (feed, file_name)
)
SELECT
    feed, file_name,
    coalesce(array_to_string(list_sort(lacking), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct(extra)), ','), '') AS extra_columns,
    len(lacking) = 0 AS is_valid
FROM compared
