WITH checked AS (
    SELECT *,
           coalesce(asset_type IN (SELECT asset_type FROM dim_asset_type), false)
           AND coalesce(utilization_rate_pct BETWEEN 0 AND 100, true)
           AND count(*) OVER (PARTITION BY asset_id, snapshot_date) = 1 AS clean
    FROM fleet_health_snapshot
)
SELECT snapshot_date, asset_type, count(*) AS row_count,
       count(*) FILTER (failure_within_30d = 1) AS failures,
       coalesce(sum(active_fault_code_count), 0)::BIGINT AS fault_codes
FROM (
    SELECT DISTINCT * FROM fleet_health ANTI JOIN checked USING (snapshot_date)
    UNION ALL
    SELECT * EXCLUDE (clean) FROM checked WHERE clean
)
GROUP BY ALL
