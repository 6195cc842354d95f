WITH readings AS (
    SELECT * FROM (
        SELECT snapshot_date, COLUMNS(* EXCLUDE (
            asset_id, asset_type, asset_subtype_model, manufacturer, region, depot_location,
            in_service_date, fuel_type, route_type, last_maintenance_type, open_recall_flag,
            critical_fault_code_flag, loaded_at, snapshot_date, load_batch_id,
            failure_within_30d, days_to_next_failure_or_censor
        ))::DOUBLE
        FROM (SELECT DISTINCT * FROM fleet_health)
    ) UNPIVOT INCLUDE NULLS (reading FOR feature_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
),
means AS (
    SELECT snapshot_date, feature_name,
           first(avg(reading)) OVER (PARTITION BY feature_name ORDER BY snapshot_date)
               AS baseline_mean,
           avg(reading) AS current_mean
    FROM readings
    GROUP BY snapshot_date, feature_name
)
SELECT *,
       CASE WHEN isfinite(baseline_mean) AND baseline_mean <> 0 THEN
           round((100 * (current_mean - baseline_mean) / baseline_mean)::DECIMAL(38, 9), 2)::DOUBLE
       END AS pct_change,
       abs(pct_change) > 15 AS drift_flag
FROM means
