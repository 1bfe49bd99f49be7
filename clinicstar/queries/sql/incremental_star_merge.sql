SELECT
    a.* REPLACE (
        total_treatment_cost::DOUBLE AS total_treatment_cost,
        total_treatment_duration::DOUBLE AS total_treatment_duration
    ),
    is_frequent_visitor,
    (
        SELECT count(*) FROM fact_treatment f
        WHERE f.appointment_id = a.appointment_id AND is_high_cost_outlier
    ) AS outlier_count
FROM dim_appointment a JOIN dim_patient USING (patient_id)
