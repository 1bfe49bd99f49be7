SELECT
    appointment_id, treatment_type, duration_minutes::DOUBLE AS duration_minutes,
    cost::DOUBLE AS cost,
    first(treatment_id ORDER BY row_seq) AS first_treatment_id,
    count(*) - 1 AS repeat_count,
    (sum(t.cost) - t.cost)::DOUBLE AS repeated_cost,
    visit_treatment_count, is_stand_in
FROM star_treatments t
JOIN (
    SELECT
        appointment_id, count(*) AS visit_treatment_count,
        count(*) > 20 * median(count(*)) OVER () AS is_stand_in
    FROM star_treatments GROUP BY appointment_id
) USING (appointment_id)
GROUP BY
    appointment_id, treatment_type, t.duration_minutes, t.cost, visit_treatment_count, is_stand_in
HAVING count(*) > 1
