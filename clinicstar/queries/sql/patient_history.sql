WITH openers AS (
    SELECT * FROM parsed_patients
    WHERE reason IS NULL
    QUALIFY (patient_name, dob, gender) IS DISTINCT FROM
        lag((patient_name, dob, gender)) OVER (PARTITION BY patient_id ORDER BY received_at, row_seq)
)
SELECT
    patient_id,
    row_number() OVER versions AS version_no,
    patient_name, dob, gender,
    received_at AS valid_from,
    lead(received_at) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM openers
WINDOW versions AS (PARTITION BY patient_id ORDER BY received_at, row_seq)
