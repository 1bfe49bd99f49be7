SELECT
    table_name, row_seq, column_name, raw_value,
    if(as_text IS NULL, 'missing', 'unreadable') AS problem
FROM cells
WHERE column_name IN ('dob', 'start_time', 'end_time') AND as_time IS NULL
