SELECT appointment_id, count(row_seq) AS duplicate_count
FROM parsed_appointments
GROUP BY ALL
HAVING duplicate_count > 1
