SELECT appointment_id, patient_id, 'before_birth' AS finding
FROM visits JOIN clean_patients USING (patient_id)
WHERE start_time < dob
UNION
SELECT appointment_id, patient_id, 'implausible_age'
FROM visits JOIN clean_patients USING (patient_id)
WHERE [year(start_time), month(start_time), day(start_time)]
    >= [year(dob) + 121, month(dob), day(dob)]
UNION
SELECT appointment_id, patient_id, 'treatment_outlasts_visit'
FROM visits JOIN clean_treatments USING (appointment_id)
WHERE duration_minutes * 60000000 > epoch_us(end_time) - epoch_us(start_time)
