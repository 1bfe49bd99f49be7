SELECT
    strftime(received_at, '%Y-%m') AS arrival_month,
    count(*) AS row_count,
    count(*) - count(cost) AS unpriced_rows,
    coalesce(sum(cost), 0)::DOUBLE AS billed_cost,
    coalesce(sum(cost) FILTER (fate = 'invalid'), 0)::DOUBLE AS invalid_cost,
    coalesce(sum(cost) FILTER (fate = 'duplicate'), 0)::DOUBLE AS duplicate_cost,
    coalesce(sum(cost) FILTER (fate = 'orphan'), 0)::DOUBLE AS orphan_cost,
    coalesce(sum(cost) FILTER (fate = 'cascaded'), 0)::DOUBLE AS cascaded_cost,
    coalesce(sum(cost) FILTER (fate = 'loaded'), 0)::DOUBLE AS loaded_cost
FROM parsed_treatments JOIN row_fates USING (row_seq)
WHERE table_name = 'treatments'
GROUP BY ALL
