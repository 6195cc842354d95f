WITH inspections AS (
    SELECT handler_id, damage_type <> 'none' AS was_damaged,
           avg(was_damaged::INT) OVER (PARTITION BY handling_path) AS path_rate
    FROM (SELECT DISTINCT * FROM shipments)
    WHERE damage_type IS NOT NULL
)
SELECT handler_id, count(*) AS inspected, count(*) FILTER (was_damaged) AS damaged,
       sum(path_rate) AS expected_damaged,
       damaged >= 3 AND damaged - expected_damaged > 2 * sqrt(expected_damaged) + 1e-9
           AS needs_coaching
FROM inspections
WHERE handler_id IS NOT NULL
GROUP BY handler_id
