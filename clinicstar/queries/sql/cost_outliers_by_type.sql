WITH placed AS (
    SELECT
        treatment_id, treatment_type, cost,
        quantile_cont(cost::DOUBLE, 0.99) OVER of_type AS type_threshold,
        99 * (count(*) OVER of_type - 1) AS wanted_place,
        100 * (rank() OVER rising - 1) AS first_place,
        100 * (count(*) OVER rising - 1) AS last_place
    FROM star_treatments
    WINDOW of_type AS (PARTITION BY treatment_type), rising AS (PARTITION BY treatment_type ORDER BY cost)
)
SELECT
    treatment_id, treatment_type, cost::DOUBLE AS cost, type_threshold,
    first_place > wanted_place AS is_above
FROM placed
WHERE last_place >= wanted_place
