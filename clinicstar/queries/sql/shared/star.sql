-- The first valid row of each id.
clean_patients AS (
    SELECT DISTINCT ON (patient_id) * EXCLUDE (reason)
    FROM parsed_patients WHERE reason IS NULL ORDER BY row_seq
),
clean_appointments AS (
    SELECT DISTINCT ON (appointment_id) * EXCLUDE (reason)
    FROM parsed_appointments WHERE reason IS NULL ORDER BY row_seq
),
clean_treatments AS (
    SELECT DISTINCT ON (treatment_id) * EXCLUDE (reason)
    FROM parsed_treatments WHERE reason IS NULL ORDER BY row_seq
),
visits AS (
    SELECT
        *,
        lag(appointment_id) OVER calendar AS previous_appointment_id,
        lag(end_time) OVER calendar AS previous_end_time
    FROM clean_appointments SEMI JOIN clean_patients USING (patient_id)
    WINDOW calendar AS (PARTITION BY patient_id ORDER BY start_time, row_seq)
),
star_treatments AS (
    SELECT t.*, patient_id, doctor_id, start_time, appointment_month
    FROM clean_treatments t JOIN visits USING (appointment_id)
),
-- The star, with exact values.
dim_patient AS (
    SELECT
        patient_id, patient_name, dob, gender,
        patient_id IN (
            SELECT patient_id FROM visits GROUP BY patient_id, appointment_month HAVING count(*) > 3
        ) AS is_frequent_visitor,
        strftime(dob, '%Y-%m') AS signup_month
    FROM clean_patients
),
dim_doctor AS (
    SELECT DISTINCT doctor_id, 'Doctor ' || doctor_id AS doctor_name FROM visits
),
dim_appointment AS (
    SELECT
        appointment_id, patient_id, doctor_id, start_time, end_time, visit_duration_minutes,
        coalesce(sum(cost), 0) AS total_treatment_cost,
        coalesce(avg(cost), 0) AS avg_treatment_cost,
        count(treatment_id) AS treatment_count,
        coalesce(sum(duration_minutes), 0) AS total_treatment_duration,
        appointment_month,
        coalesce(start_time < previous_end_time, false) AS has_overlap
    FROM visits LEFT JOIN clean_treatments USING (appointment_id)
    GROUP BY ALL
),
fact_treatment AS (
    SELECT
        treatment_id, appointment_id, treatment_type, duration_minutes, cost,
        -- A cost reaches the percentile if its last place in rising order does.
        100 * (count(*) OVER (ORDER BY cost) - 1) >= 99 * (count(*) OVER () - 1)
            AS is_high_cost_outlier
    FROM star_treatments
),
-- The star as the warehouse stores it.
gold_appointment AS (
    SELECT * REPLACE (
        try_cast(
            ((epoch_us(end_time) - epoch_us(start_time) + 300000) // 600000) * 0.01 AS DECIMAL(10, 2)
        ) AS visit_duration_minutes,
        try_cast(round(total_treatment_cost, 2) AS DECIMAL(12, 2)) AS total_treatment_cost,
        try_cast(
            coalesce(
                (floor(total_treatment_cost * 200)::HUGEINT + treatment_count)
                    // nullif(2 * treatment_count, 0),
                0
            )::DECIMAL(30, 0) * 0.01 AS DECIMAL(12, 2)
        ) AS avg_treatment_cost,
        try_cast(round(total_treatment_duration, 2) AS DECIMAL(10, 2)) AS total_treatment_duration
    )
    FROM dim_appointment
),
gold_treatment AS (
    SELECT * REPLACE (
        try_cast(round(duration_minutes, 2) AS DECIMAL(10, 2)) AS duration_minutes,
        try_cast(round(cost, 2) AS DECIMAL(12, 2)) AS cost
    )
    FROM fact_treatment
),
-- What becomes of each raw row.
checked_rows AS (
    SELECT 'patients' AS table_name, row_seq, patient_id AS business_id, reason, 'loaded' AS if_kept
    FROM parsed_patients
    UNION ALL
    SELECT
        'appointments', row_seq, appointment_id, reason,
        if(patient_id IN (SELECT patient_id FROM clean_patients), 'loaded', 'orphan')
    FROM parsed_appointments
    UNION ALL
    SELECT
        'treatments', row_seq, treatment_id, reason,
        CASE
            WHEN appointment_id IN (SELECT appointment_id FROM visits) THEN 'loaded'
            WHEN appointment_id IN (SELECT appointment_id FROM clean_appointments) THEN 'cascaded'
            ELSE 'orphan'
        END
    FROM parsed_treatments
),
row_fates AS (
    SELECT
        table_name, row_seq, business_id,
        CASE
            WHEN reason IS NOT NULL THEN 'invalid'
            WHEN row_seq > first_valid THEN 'duplicate'
            ELSE if_kept
        END AS fate,
        CASE WHEN fate = 'duplicate' THEN first_valid END AS kept_row_seq
    FROM (
        SELECT
            *,
            min(row_seq) FILTER (reason IS NULL) OVER (PARTITION BY table_name, business_id)
                AS first_valid
        FROM checked_rows
    )
),
run_counters AS (
    SELECT
        count(*) AS rows_extracted,
        count(*) FILTER (fate NOT IN ('invalid', 'duplicate')) AS rows_transformed,
        count(*) FILTER (fate = 'loaded') + (SELECT count(*) FROM dim_doctor) AS rows_loaded,
        count(*) FILTER (fate = 'invalid') AS invalid_records,
        count(*) FILTER (fate = 'duplicate') AS duplicates_removed,
        count(*) FILTER (fate = 'orphan' AND table_name = 'appointments') AS orphan_appointments,
        count(*) FILTER (fate = 'orphan' AND table_name = 'treatments') AS orphan_treatments,
        count(*) FILTER (fate = 'cascaded') AS cascaded_treatments
    FROM row_fates
),
business_metrics AS (
    SELECT
        coalesce(avg(cost), 0) AS average_treatment_cost,
        (SELECT coalesce(median(visit_duration_minutes), 0) FROM visits) AS median_visit_duration,
        coalesce(stddev_pop(duration_minutes), 0) AS std_treatment_duration,
        coalesce(quantile_cont(cost::DOUBLE, 0.99), 0) AS high_cost_threshold
    FROM star_treatments
)
