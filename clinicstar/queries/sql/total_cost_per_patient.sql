SELECT patient_id, patient_name, sum(total_treatment_cost)::DOUBLE AS total_cost
FROM gold_appointment JOIN clean_patients USING (patient_id)
GROUP BY ALL
