SELECT count(*) AS orphan_treatments
FROM parsed_treatments ANTI JOIN parsed_appointments USING (appointment_id)
