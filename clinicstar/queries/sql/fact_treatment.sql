SELECT * REPLACE (duration_minutes::DOUBLE AS duration_minutes, cost::DOUBLE AS cost)
FROM fact_treatment
