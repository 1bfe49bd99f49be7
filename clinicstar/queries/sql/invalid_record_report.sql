SELECT table_name, reason, count(*) AS row_count
FROM checked_rows
WHERE reason IS NOT NULL
GROUP BY ALL
