WITH checked AS (
    SELECT *,
           coalesce(asset_type IN (SELECT asset_type FROM dim_asset_type), false)
           AND coalesce(utilization_rate_pct BETWEEN 0 AND 100, true)
           AND count(*) OVER (PARTITION BY asset_id, snapshot_date) = 1 AS clean
    FROM fleet_health_snapshot
)
SELECT * EXCLUDE (clean)
FROM checked AS own ANTI JOIN dq_quarantine USING (asset_id)
WHERE NOT EXISTS (
    FROM checked AS other
    WHERE other.asset_id = own.asset_id AND other.snapshot_date <= own.snapshot_date
      AND NOT other.clean
)
