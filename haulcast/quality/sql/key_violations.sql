WITH versions AS (
    SELECT * EXCLUDE (load_batch_id, loaded_at), count(*) AS copies
    FROM (
        SELECT 'fleet_health_snapshot' AS table_name, * FROM fleet_health_snapshot
        UNION ALL
        SELECT 'fleet_health', * FROM fleet_health
    )
    GROUP BY ALL
)
SELECT table_name, asset_id, snapshot_date, sum(copies)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (asset_type IS NULL), 0)::BIGINT AS null_type_rows,
       count(*) AS version_count
FROM versions
GROUP BY ALL
HAVING row_count > 1 OR null_type_rows > 0
