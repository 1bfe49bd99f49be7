WITH spending AS (
    SELECT appointment_month, patient_id, sum(cost) AS spent FROM star_treatments GROUP BY ALL
)
SELECT
    appointment_month,
    row_number() OVER (PARTITION BY appointment_month ORDER BY spent DESC, patient_id) AS cost_rank,
    patient_id,
    spent::DOUBLE AS total_cost,
    spent / nullif(sum(spent) OVER (PARTITION BY appointment_month), 0) AS month_share
FROM spending
QUALIFY cost_rank <= 10
