SELECT row_seq, appointment_id, start_time, end_time, visit_duration_minutes
FROM parsed_appointments
