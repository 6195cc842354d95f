WITH readings AS (
    SELECT region, asset_type,
           snapshot_date = min(snapshot_date) OVER () AS is_first,
           snapshot_date = max(snapshot_date) OVER () AS is_last,
           unnest(['active_fault_code_count', 'days_since_last_maintenance']) AS feature_name,
           unnest([active_fault_code_count, days_since_last_maintenance]) AS reading
    FROM (SELECT DISTINCT * FROM fleet_health)
),
means AS (
    SELECT region, asset_type, feature_name, avg(reading) FILTER (is_first) AS baseline_mean,
           avg(reading) FILTER (is_last) AS current_mean
    FROM readings
    GROUP BY ALL
    HAVING bool_or(is_last)
)
SELECT *,
       CASE WHEN isfinite(baseline_mean) AND baseline_mean <> 0 THEN
           round((100 * (current_mean - baseline_mean) / baseline_mean)::DECIMAL(38, 9), 2)::DOUBLE
       END AS pct_change,
       abs(pct_change) > 15 AS drift_flag
FROM means
