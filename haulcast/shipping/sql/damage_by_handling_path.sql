SELECT handling_path, damage_type, count(*) AS cases,
       (sum(cases) OVER (PARTITION BY handling_path))::BIGINT AS inspected,
       cases / inspected AS case_rate,
       case_rate / (sum(cases) OVER (PARTITION BY damage_type) / sum(cases) OVER ()) AS lift
FROM (SELECT DISTINCT * FROM shipments)
WHERE damage_type IS NOT NULL
GROUP BY handling_path, damage_type
QUALIFY damage_type <> 'none'
