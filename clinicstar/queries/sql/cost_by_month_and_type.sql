SELECT
    ['month_type', 'month', 'type', 'total'][grouping(appointment_month, treatment_type) + 1] AS grain,
    appointment_month, treatment_type,
    count(*) AS treatment_count,
    count(DISTINCT patient_id) AS patient_count,
    sum(cost)::DOUBLE AS total_cost,
    avg(cost) AS avg_cost
FROM star_treatments
GROUP BY CUBE (appointment_month, treatment_type)
HAVING treatment_count > 0
