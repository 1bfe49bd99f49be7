SELECT * REPLACE (
    visit_duration_minutes::DOUBLE AS visit_duration_minutes,
    total_treatment_cost::DOUBLE AS total_treatment_cost,
    avg_treatment_cost::DOUBLE AS avg_treatment_cost,
    total_treatment_duration::DOUBLE AS total_treatment_duration
)
FROM gold_appointment
