SELECT
    p.*,
    count(appointment_id) AS visit_count,
    count(DISTINCT doctor_id) AS doctor_count,
    coalesce(sum(treatment_count), 0)::BIGINT AS treatment_count,
    coalesce(sum(total_treatment_cost), 0)::DOUBLE AS total_cost
FROM dim_patient p LEFT JOIN dim_appointment USING (patient_id)
GROUP BY ALL
