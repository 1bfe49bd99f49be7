-- The spellings of a missing value.
missing_tokens AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS token
),
required_columns (feed, required) AS (
    VALUES
        ('patients', ['patient_id', 'patient_name', 'dob', 'gender']),
        ('appointments', ['appointment_id', 'patient_id', 'doctor_id', 'start_time', 'end_time']),
        ('treatments', ['treatment_id', 'appointment_id', 'treatment_type', 'duration_minutes', 'cost'])
)
