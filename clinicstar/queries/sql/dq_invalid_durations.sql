SELECT count(*) - count(*) FILTER (end_time > start_time) AS invalid_duration_count
FROM parsed_appointments
