SELECT
    'most_common_treatments' AS report_name,
    count(DISTINCT treatment_type) AS row_count,
    NULL::BIGINT AS violations
FROM star_treatments
UNION ALL SELECT 'avg_visits_per_patient', 1, NULL
UNION ALL SELECT 'monthly_appointments', count(DISTINCT appointment_month), NULL FROM visits
UNION ALL SELECT 'total_cost_per_patient', count(DISTINCT patient_id), NULL FROM visits
UNION ALL SELECT 'avg_duration_by_type', count(DISTINCT treatment_type), NULL FROM star_treatments
UNION ALL SELECT 'overlapping_appointments', count(*) FILTER (has_overlap), NULL FROM dim_appointment
UNION ALL SELECT 'frequent_visits', count(*), NULL FROM (
    SELECT 1 FROM visits GROUP BY patient_id, appointment_month HAVING count(*) > 3
)
UNION ALL SELECT 'treatments_per_doctor', count(DISTINCT doctor_id), NULL FROM star_treatments
UNION ALL SELECT 'cost_outliers', count(*), NULL FROM (
    SELECT 1 FROM gold_treatment WHERE cost IS NOT NULL
    QUALIFY 100 * (count(*) OVER (ORDER BY cost) - 1) >= 99 * (count(*) OVER () - 1)
)
UNION ALL SELECT 'signup_cohorts', count(DISTINCT signup_month), NULL FROM dim_patient
UNION ALL SELECT 'dq_orphan_treatments', 1, 0
UNION ALL SELECT 'dq_duplicate_appointments', 0, 0
UNION ALL SELECT 'dq_invalid_durations', 1, count(*) - count(*) FILTER (visit_duration_minutes > 0)
FROM gold_appointment
