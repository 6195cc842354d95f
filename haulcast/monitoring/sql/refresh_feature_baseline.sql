WITH current_assets AS (
    SELECT DISTINCT * FROM fleet_health
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM fleet_health)
),
fresh AS (
    SELECT unnest(['active_fault_code_count', 'days_since_last_maintenance']) AS feature_name,
           unnest([avg(active_fault_code_count), avg(days_since_last_maintenance)]) AS baseline_mean
    FROM current_assets
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM feature_baseline ANTI JOIN fresh USING (feature_name)
