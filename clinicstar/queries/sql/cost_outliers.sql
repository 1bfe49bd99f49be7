SELECT * REPLACE (duration_minutes::DOUBLE AS duration_minutes, cost::DOUBLE AS cost)
FROM gold_treatment g
WHERE cost IS NOT NULL
QUALIFY 100 * (count(*) OVER (ORDER BY g.cost) - 1) >= 99 * (count(*) OVER () - 1)
