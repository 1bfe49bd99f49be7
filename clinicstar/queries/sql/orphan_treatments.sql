SELECT
    treatment_id, appointment_id, treatment_type,
    duration_minutes::DOUBLE AS duration_minutes, cost::DOUBLE AS cost,
    if(appointment_id IN (SELECT appointment_id FROM clean_appointments), 'cascaded', 'orphan')
        AS cause
FROM clean_treatments ANTI JOIN star_treatments USING (treatment_id)
