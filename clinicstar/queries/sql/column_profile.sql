WITH fields AS (
    SELECT feed AS table_name, unnest(required) AS column_name FROM required_columns
),
typed AS (
    SELECT
        *,
        CASE
            WHEN ends_with(column_name, '_id') THEN as_id::VARCHAR
            WHEN ends_with(column_name, '_time') THEN as_time::VARCHAR
            WHEN column_name = 'dob' THEN as_time::DATE::VARCHAR
            WHEN column_name IN ('duration_minutes', 'cost') THEN as_number::VARCHAR
            ELSE as_text
        END AS value
    FROM cells
)
SELECT
    table_name, column_name,
    count(row_seq) AS row_count,
    count(row_seq) - count(as_text) AS missing_count,
    count(as_text) - count(value) AS unreadable_count,
    count(DISTINCT value) AS distinct_count
FROM fields LEFT JOIN typed USING (table_name, column_name)
GROUP BY ALL
