SELECT
    feed, file_name, line_no, line_text,
    len(names) AS expected_fields,
    len(fields) AS found_fields,
    if(found_fields > expected_fields, 'skipped', 'padded') AS outcome
FROM headed_lines
WHERE found_fields <> expected_fields
