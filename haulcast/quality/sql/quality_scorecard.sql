WITH checked AS (
    SELECT *,
           coalesce(asset_type IN (SELECT asset_type FROM dim_asset_type), false)
           AND coalesce(utilization_rate_pct BETWEEN 0 AND 100, true)
           AND count(*) OVER (PARTITION BY asset_id, snapshot_date) = 1 AS clean
    FROM fleet_health_snapshot
)
SELECT snapshot_date, depot_location, count(*) AS landed_rows,
       count(*) FILTER (asset_type IS NULL) AS missing_type_rows,
       count(*) FILTER (asset_class IS NULL) AS unknown_type_rows,
       count(*) FILTER (utilization_rate_pct NOT BETWEEN 0 AND 100) AS invalid_utilization_rows,
       count(*) FILTER (key_rows > 1) AS duplicate_rows,
       count(*) FILTER (clean) AS clean_rows,
       avg(clean::INT) AS pass_rate
FROM (SELECT *, count(*) OVER (PARTITION BY asset_id, snapshot_date) AS key_rows FROM checked)
LEFT JOIN dim_asset_type USING (asset_type)
GROUP BY ALL
