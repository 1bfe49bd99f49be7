SELECT appointment_id, patient_id, doctor_id, start_time, end_time, visit_duration_minutes
FROM clean_appointments
