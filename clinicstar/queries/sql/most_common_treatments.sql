SELECT treatment_type, count(treatment_id) AS treatment_count FROM star_treatments GROUP BY ALL
