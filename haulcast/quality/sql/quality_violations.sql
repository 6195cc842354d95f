WITH findings AS (
    SELECT asset_id, snapshot_date, unnest([
        {'rule_violated': 'missing_asset_type', 'detail': 'asset_type is null',
         'applies': asset_type IS NULL},
        {'rule_violated': 'invalid_utilization_pct', 'detail': utilization_rate_pct::VARCHAR,
         'applies': utilization_rate_pct NOT BETWEEN 0 AND 100},
        {'rule_violated': 'unknown_asset_type', 'detail': asset_type,
         'applies': (asset_type IN (SELECT asset_type FROM dim_asset_type)) IS NOT TRUE},
        {'rule_violated': 'duplicate_asset_id', 'detail': 'count>1',
         'applies': row_number() OVER (PARTITION BY asset_id, snapshot_date) = 2}
    ], recursive := true)
    FROM fleet_health_snapshot
)
SELECT * EXCLUDE (applies) FROM findings WHERE applies
