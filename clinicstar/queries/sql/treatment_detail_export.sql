SELECT
    f.* REPLACE (duration_minutes::DOUBLE AS duration_minutes, cost::DOUBLE AS cost),
    patient_id, doctor_id, start_time, appointment_month, has_overlap,
    patient_name, gender, is_frequent_visitor, doctor_name
FROM fact_treatment f
JOIN dim_appointment USING (appointment_id)
JOIN dim_patient USING (patient_id)
JOIN dim_doctor USING (doctor_id)
