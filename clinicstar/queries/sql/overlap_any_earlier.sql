SELECT
    appointment_id, patient_id, doctor_id,
    (
        SELECT count(*) FROM visits e
        WHERE e.patient_id = v.patient_id AND e.end_time > v.start_time
            AND (e.start_time, e.row_seq) < (v.start_time, v.row_seq)
    ) AS patient_open_visits,
    (
        SELECT count(*) FROM visits e
        WHERE e.doctor_id = v.doctor_id AND e.end_time > v.start_time
            AND (e.start_time, e.row_seq) < (v.start_time, v.row_seq)
    ) AS doctor_open_visits
FROM visits v
