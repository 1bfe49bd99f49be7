WITH needs AS (
    SELECT
        'appointments' AS table_name, appointment_id AS business_id, a.received_at,
        p.received_at AS released_at
    FROM clean_appointments a LEFT JOIN clean_patients p USING (patient_id)
    UNION ALL
    SELECT
        'treatments', treatment_id, t.received_at,
        CASE WHEN p.received_at IS NOT NULL THEN greatest(a.received_at, p.received_at) END
    FROM clean_treatments t
    LEFT JOIN clean_appointments a USING (appointment_id)
    LEFT JOIN clean_patients p USING (patient_id)
)
SELECT *, (epoch_us(released_at) - epoch_us(received_at)) / 3600e6 AS wait_hours
FROM needs
WHERE released_at IS NULL OR released_at > received_at
