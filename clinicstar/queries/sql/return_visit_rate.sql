WITH waits AS (
    SELECT v.doctor_id, epoch_us(n.start_time) - epoch_us(v.end_time) AS micros
    FROM visits v ASOF LEFT JOIN visits n ON v.patient_id = n.patient_id AND v.end_time <= n.start_time
)
SELECT
    doctor_id,
    count(*) AS visit_count,
    count(*) FILTER (micros <= 30 * 86400000000) AS returned_count,
    returned_count / visit_count AS return_rate,
    avg(micros) FILTER (micros <= 30 * 86400000000) / 86400e6 AS avg_wait_days
FROM waits
GROUP BY doctor_id
