SELECT count(*) / nullif(count(DISTINCT patient_id), 0) AS average_visits_per_patient FROM visits
