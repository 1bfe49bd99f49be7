WITH changes AS (
    SELECT doctor_id, appointment_month, unnest([start_time, end_time]) AS moment, unnest([1, -1]) AS step
    FROM visits
),
stretches AS (
    SELECT
        doctor_id, appointment_month,
        sum(step) OVER calendar AS open_visits,
        epoch_us(lead(moment) OVER calendar) - epoch_us(moment) AS micros
    FROM changes
    WINDOW calendar AS (PARTITION BY doctor_id, appointment_month ORDER BY moment)
),
busy AS (
    SELECT doctor_id, appointment_month, sum(micros) / 60e6 AS busy_minutes
    FROM stretches WHERE open_visits > 0 GROUP BY ALL
)
SELECT
    doctor_id, appointment_month,
    count(*) AS visit_count,
    count(DISTINCT patient_id) AS patient_count,
    sum(visit_duration_minutes) AS booked_minutes,
    busy_minutes,
    sum(treatment_count)::BIGINT AS treatment_count,
    sum(total_treatment_cost)::DOUBLE AS total_cost
FROM dim_appointment JOIN busy USING (doctor_id, appointment_month)
GROUP BY ALL
