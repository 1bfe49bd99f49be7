WITH dated AS (
    SELECT patient_id, start_time, min(start_time) OVER (PARTITION BY patient_id) AS first_visit
    FROM visits
),
active AS (
    SELECT
        strftime(first_visit, '%Y-%m') AS cohort_month,
        date_diff('month', first_visit, start_time) AS months_since,
        count(DISTINCT patient_id) AS active_patients
    FROM dated GROUP BY ALL
),
cohorts AS (
    SELECT strftime(first_visit, '%Y-%m') AS cohort_month, count(DISTINCT patient_id) AS cohort_size
    FROM dated GROUP BY ALL
)
SELECT *, active_patients / cohort_size AS retention FROM active JOIN cohorts USING (cohort_month)
