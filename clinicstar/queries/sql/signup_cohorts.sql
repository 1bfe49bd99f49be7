SELECT
    strftime(dob, '%Y-%m') AS signup_month,
    count(DISTINCT patient_id) AS patient_count,
    count(treatment_id) AS treatment_count,
    treatment_count / patient_count AS treatments_per_patient
FROM clean_patients LEFT JOIN star_treatments USING (patient_id)
GROUP BY signup_month
