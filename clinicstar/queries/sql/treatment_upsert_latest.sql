SELECT
    treatment_id, appointment_id, treatment_type,
    duration_minutes::DOUBLE AS duration_minutes, cost::DOUBLE AS cost, row_seq,
    count(*) OVER (PARTITION BY treatment_id) AS version_count
FROM parsed_treatments
WHERE reason IS NULL
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY treatment_id)
