WITH deadlines AS (
    SELECT
        appointment_month,
        greatest(v.received_at, p.received_at) AS known_at,
        date_trunc('month', start_time) + INTERVAL 1 MONTH AS month_end,
        unnest([0, 1, 7, 14, 30])::BIGINT AS grace_days
    FROM visits v JOIN clean_patients p USING (patient_id)
)
SELECT
    appointment_month,
    grace_days,
    count(*) FILTER (known_at < month_end + to_days(grace_days)) AS known_visits,
    count(*) AS all_visits,
    known_visits / all_visits AS completeness
FROM deadlines
GROUP BY appointment_month, grace_days
