WITH readings AS (
    SELECT * FROM (
        SELECT snapshot_date, COLUMNS(* EXCLUDE (
            asset_id, asset_type, asset_subtype_model, manufacturer, region, depot_location,
            in_service_date, fuel_type, route_type, last_maintenance_type, open_recall_flag,
            critical_fault_code_flag, loaded_at, snapshot_date
        ))::DOUBLE
        FROM (SELECT DISTINCT * FROM fleet_health)
    ) UNPIVOT INCLUDE NULLS (reading FOR feature_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
),
means AS (
    SELECT feature_name, avg(reading) AS current_mean FROM readings
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM fleet_health)
    GROUP BY ALL
)
SELECT feature_name, baseline_mean, current_mean,
       CASE WHEN isfinite(baseline_mean) AND baseline_mean <> 0 THEN
           round((100 * (current_mean - baseline_mean) / baseline_mean)::DECIMAL(38, 9), 2)::DOUBLE
       END AS pct_change,
       abs(pct_change) > 15 AS drift_flag,
       TIMESTAMPTZ '2026-09-01 12:00:00+00' AS checked_at
FROM feature_baseline LEFT JOIN means USING (feature_name)
