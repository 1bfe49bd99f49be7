SELECT * REPLACE (
    total_treatment_cost::DOUBLE AS total_treatment_cost,
    total_treatment_duration::DOUBLE AS total_treatment_duration
)
FROM dim_appointment
