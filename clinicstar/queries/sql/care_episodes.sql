WITH RECURSIVE episodes AS (
    SELECT patient_id, 1::BIGINT AS episode_no, min(start_time) AS episode_start
    FROM visits GROUP BY patient_id
    UNION ALL
    SELECT patient_id, episode_no + 1, min(start_time)
    FROM episodes JOIN visits USING (patient_id)
    WHERE start_time >= episode_start + INTERVAL 30 DAY
    GROUP BY patient_id, episode_no
)
SELECT
    patient_id, episode_no, episode_start,
    max(end_time) AS episode_end,
    count(*) AS visit_count,
    sum(total_treatment_cost)::DOUBLE AS total_cost
FROM episodes JOIN dim_appointment USING (patient_id)
WHERE start_time >= episode_start AND start_time < episode_start + INTERVAL 30 DAY
GROUP BY ALL
