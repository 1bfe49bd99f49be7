WITH whole_rows AS (
    SELECT table_name, list(as_text ORDER BY column_name) AS texts, count(*) - count(as_text) AS gaps
    FROM cells
    GROUP BY table_name, row_seq
)
SELECT
    feed AS table_name,
    count(texts) AS row_count,
    '' AS missing_columns,
    coalesce(sum(gaps), 0)::BIGINT AS missing_values,
    count(texts) - count(DISTINCT texts) AS duplicate_rows
FROM required_columns LEFT JOIN whole_rows ON feed = table_name
GROUP BY feed
