-- The number of open visits can only peak at midnight or when a visit starts.
WITH moments AS (
    SELECT DISTINCT unnest([start_time, start_time::DATE::TIMESTAMP]) AS moment FROM visits
),
levels AS (
    SELECT
        moment,
        count(start_time) AS open_visits,
        count(*) FILTER (start_time = moment) AS starts
    FROM moments LEFT JOIN visits ON start_time <= moment AND moment < end_time
    GROUP BY ALL
)
SELECT
    moment::DATE AS visit_day,
    sum(starts)::BIGINT AS visits_started,
    max(open_visits) AS peak_open_visits,
    first(moment ORDER BY open_visits DESC, moment) AS peak_time
FROM levels
GROUP BY ALL
