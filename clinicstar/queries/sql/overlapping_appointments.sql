SELECT patient_id, patient_name, appointment_id, start_time, end_time
FROM visits JOIN clean_patients USING (patient_id)
WHERE start_time < previous_end_time
