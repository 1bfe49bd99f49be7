WITH aged AS (
    SELECT
        gender, treatment_type, cost,
        year(start_time) - year(dob) - (strftime(start_time, '%m%d') < strftime(dob, '%m%d'))::INT AS age
    FROM star_treatments JOIN clean_patients USING (patient_id)
),
mix AS (
    SELECT
        CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_band, gender, treatment_type,
        count(*) AS treatment_count,
        sum(cost)::DOUBLE AS total_cost
    FROM aged GROUP BY ALL
)
SELECT *, treatment_count / sum(treatment_count) OVER (PARTITION BY age_band, gender) AS share
FROM mix
