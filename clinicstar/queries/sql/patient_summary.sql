WITH seen AS (
    SELECT
        patient_id,
        count(appointment_id) AS visit_count,
        count(DISTINCT doctor_id) AS doctor_count,
        min(start_time) AS first_visit,
        max(start_time) AS last_visit
    FROM clean_patients LEFT JOIN visits USING (patient_id)
    GROUP BY ALL
),
given AS (
    SELECT patient_id, f.*, count(*) OVER (PARTITION BY patient_id, f.treatment_type) AS times
    FROM fact_treatment f JOIN visits USING (appointment_id)
)
SELECT
    seen.*,
    count(treatment_id) AS treatment_count,
    coalesce(sum(cost), 0)::DOUBLE AS total_cost,
    count(*) FILTER (is_high_cost_outlier) AS outlier_count,
    first(treatment_type ORDER BY times DESC, treatment_type) AS usual_treatment
FROM seen LEFT JOIN given USING (patient_id)
GROUP BY ALL
