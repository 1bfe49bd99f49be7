WITH counted AS (
    SELECT
        'patients' AS table_name,
        count(*) - count(DISTINCT patient_id) AS pk_patient_id,
        count(*) - count(patient_name) AS not_null_patient_name
    FROM parsed_patients
    UNION ALL BY NAME
    SELECT
        'appointments' AS table_name,
        count(*) - count(DISTINCT appointment_id) AS pk_appointment_id,
        count(patient_id) - count(*) FILTER (patient_id IN (SELECT patient_id FROM parsed_patients))
            AS fk_patient_id,
        count(*) - count(patient_id) AS not_null_patient_id,
        count(*) - count(doctor_id) AS not_null_doctor_id,
        count(*) - count(start_time) AS not_null_start_time,
        count(*) - count(end_time) AS not_null_end_time
    FROM parsed_appointments
    UNION ALL BY NAME
    SELECT
        'treatments' AS table_name,
        count(*) - count(DISTINCT treatment_id) AS pk_treatment_id,
        count(appointment_id)
            - count(*) FILTER (appointment_id IN (SELECT appointment_id FROM parsed_appointments))
            AS fk_appointment_id,
        count(*) - count(appointment_id) AS not_null_appointment_id
    FROM parsed_treatments
)
UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name)) INTO NAME constraint_name VALUE violations
