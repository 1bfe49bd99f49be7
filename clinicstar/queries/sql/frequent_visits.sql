SELECT patient_id, appointment_month, count(appointment_id) AS monthly_visits
FROM visits
GROUP BY ALL
HAVING monthly_visits > 3
