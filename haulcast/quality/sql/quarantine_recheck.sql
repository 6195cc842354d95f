WITH checked AS (
    SELECT *,
           coalesce(asset_type IN (SELECT asset_type FROM dim_asset_type), false)
           AND coalesce(utilization_rate_pct BETWEEN 0 AND 100, true)
           AND count(*) OVER (PARTITION BY asset_id, snapshot_date) = 1 AS clean
    FROM fleet_health_snapshot
),
newest AS (
    SELECT DISTINCT ON (asset_id) asset_id, snapshot_date, clean
    FROM checked ORDER BY asset_id, snapshot_date DESC
)
SELECT asset_id, count(*) AS violation_count, max(quarantined_at) AS last_quarantined_at,
       snapshot_date AS latest_snapshot,
       CASE WHEN clean THEN 'clean' WHEN NOT clean THEN 'failing' ELSE 'absent' END AS status
FROM dq_quarantine LEFT JOIN newest USING (asset_id)
WHERE asset_id IS NOT NULL
GROUP BY ALL
