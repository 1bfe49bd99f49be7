SELECT treatment_type, avg(duration_minutes) AS avg_duration_minutes FROM gold_treatment GROUP BY ALL
