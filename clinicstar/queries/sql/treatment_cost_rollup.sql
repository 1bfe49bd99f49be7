SELECT
    appointment_id,
    coalesce(sum(cost), 0)::DOUBLE AS total_treatment_cost,
    avg(cost) AS avg_treatment_cost,
    count(treatment_id) AS treatment_count,
    coalesce(sum(duration_minutes), 0)::DOUBLE AS total_treatment_duration
FROM parsed_treatments
WHERE appointment_id IS NOT NULL
GROUP BY ALL
