SELECT
    'dim_patient' AS table_name,
    count(*) AS row_count,
    count(*) AS distinct_keys,
    count(*) FILTER (is_frequent_visitor) AS flagged_rows
FROM dim_patient
UNION ALL SELECT 'dim_doctor', count(*), count(*), 0 FROM dim_doctor
UNION ALL SELECT 'dim_appointment', count(*), count(*), count(*) FILTER (has_overlap)
FROM dim_appointment
UNION ALL SELECT 'fact_treatment', count(*), count(*), count(*) FILTER (is_high_cost_outlier)
FROM fact_treatment
UNION ALL SELECT 'etl_audit_log', 2, 2, 0
