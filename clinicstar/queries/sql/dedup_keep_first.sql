WITH valid AS (
    SELECT
        'patients' AS table_name, patient_id AS business_id, row_seq,
        [patient_name, dob::VARCHAR, gender] AS content
    FROM parsed_patients WHERE reason IS NULL
    UNION ALL
    SELECT
        'appointments', appointment_id, row_seq,
        [patient_id::VARCHAR, doctor_id::VARCHAR, start_time::VARCHAR, end_time::VARCHAR]
    FROM parsed_appointments WHERE reason IS NULL
    UNION ALL
    SELECT
        'treatments', treatment_id, row_seq,
        [appointment_id::VARCHAR, treatment_type, duration_minutes::VARCHAR, cost::VARCHAR]
    FROM parsed_treatments WHERE reason IS NULL
),
compared AS (
    SELECT *, first(content) OVER (PARTITION BY table_name, business_id ORDER BY row_seq) AS kept
    FROM valid
)
SELECT
    table_name, business_id,
    min(row_seq) AS kept_row_seq,
    count(*) - 1 AS removed_count,
    count(*) FILTER (content IS DISTINCT FROM kept) AS conflicting_count
FROM compared
GROUP BY ALL
HAVING removed_count > 0
