SELECT doctor_id, 'Doctor ' || doctor_id AS doctor_name, count(*) AS total_treatments
FROM star_treatments
GROUP BY ALL
