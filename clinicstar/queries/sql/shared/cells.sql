-- Every cell of the three feeds, read in each of the forms that a field can have.
raw_cells AS (
    SELECT 'patients' AS table_name, * FROM patients
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (patient_id, patient_name, dob, gender))
    UNION ALL BY NAME
    SELECT 'appointments' AS table_name, * FROM appointments
    UNPIVOT INCLUDE NULLS (
        raw_value FOR column_name IN (appointment_id, patient_id, doctor_id, start_time, end_time)
    )
    UNION ALL BY NAME
    SELECT 'treatments' AS table_name, * FROM treatments
    UNPIVOT INCLUDE NULLS (
        raw_value FOR column_name
        IN (treatment_id, appointment_id, treatment_type, duration_minutes, cost)
    )
),
cells AS (
    SELECT
        *,
        CASE WHEN token IS NULL THEN raw_value END AS as_text,
        nullif(regexp_replace(as_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
            AS as_stripped,
        regexp_replace(raw_value, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS bare,
        CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(bare AS DECIMAL(28, 9))
        END AS as_number,
        try_cast(trunc(as_number) AS BIGINT) AS as_id,
        CASE
            WHEN bare NOT LIKE '0000%' AND regexp_full_match(
                bare, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?'
            )
            THEN try_cast(bare AS TIMESTAMP)
        END AS as_time
    FROM raw_cells LEFT JOIN missing_tokens ON raw_value = token
),
-- The feeds with typed fields, and the first rule that each row breaks.
parsed_patients AS (
    SELECT
        row_seq,
        received_at,
        max(as_id) FILTER (column_name = 'patient_id') AS patient_id,
        array_to_string(
            list_transform(
                regexp_extract_all(max(as_stripped) FILTER (column_name = 'patient_name'), '\pL+|\PL+'),
                lambda run: upper(run[1]) || lower(run[2:])
            ),
            ''
        ) AS patient_name,
        (max(as_time) FILTER (column_name = 'dob'))::DATE AS dob,
        regexp_replace(
            upper(max(as_stripped) FILTER (column_name = 'gender')), '^(?:(M)ALE|(F)EMALE)$', '\1\2'
        ) AS gender,
        CASE
            WHEN patient_id IS NULL THEN 'bad_patient_id'
            WHEN patient_name IS NULL THEN 'bad_patient_name'
            WHEN dob IS NULL THEN 'bad_dob'
        END AS reason
    FROM cells
    WHERE table_name = 'patients'
    GROUP BY row_seq, received_at
),
parsed_appointments AS (
    SELECT
        row_seq,
        received_at,
        max(as_id) FILTER (column_name = 'appointment_id') AS appointment_id,
        max(as_id) FILTER (column_name = 'patient_id') AS patient_id,
        max(as_id) FILTER (column_name = 'doctor_id') AS doctor_id,
        max(as_time) FILTER (column_name = 'start_time') AS start_time,
        max(as_time) FILTER (column_name = 'end_time') AS end_time,
        (epoch_us(end_time) - epoch_us(start_time)) / 60e6 AS visit_duration_minutes,
        strftime(start_time, '%Y-%m') AS appointment_month,
        CASE
            WHEN appointment_id IS NULL THEN 'bad_appointment_id'
            WHEN patient_id IS NULL THEN 'bad_patient_id'
            WHEN doctor_id IS NULL THEN 'bad_doctor_id'
            WHEN start_time IS NULL THEN 'bad_start_time'
            WHEN end_time IS NULL THEN 'bad_end_time'
            WHEN end_time <= start_time THEN 'non_positive_duration'
        END AS reason
    FROM cells
    WHERE table_name = 'appointments'
    GROUP BY row_seq, received_at
),
parsed_treatments AS (
    SELECT
        row_seq,
        received_at,
        max(as_id) FILTER (column_name = 'treatment_id') AS treatment_id,
        max(as_id) FILTER (column_name = 'appointment_id') AS appointment_id,
        max(as_text) FILTER (column_name = 'treatment_type') AS treatment_type,
        max(as_number) FILTER (column_name = 'duration_minutes') AS duration_minutes,
        max(as_number) FILTER (column_name = 'cost') AS cost,
        CASE
            WHEN treatment_id IS NULL THEN 'bad_treatment_id'
            WHEN appointment_id IS NULL THEN 'bad_appointment_id'
            WHEN treatment_type IS NULL THEN 'bad_treatment_type'
            WHEN duration_minutes IS NULL THEN 'bad_duration_minutes'
            WHEN cost IS NULL THEN 'bad_cost'
            WHEN duration_minutes <= 0 THEN 'non_positive_duration'
            WHEN cost < 0 THEN 'negative_cost'
        END AS reason
    FROM cells
    WHERE table_name = 'treatments'
    GROUP BY row_seq, received_at
)
