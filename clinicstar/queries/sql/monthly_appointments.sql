SELECT appointment_month, count(appointment_id) AS total_appointments FROM visits GROUP BY ALL
