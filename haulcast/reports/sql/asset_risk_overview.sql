WITH current_assets AS (
    SELECT DISTINCT * FROM fleet_health
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM fleet_health)
)
SELECT asset_id, asset_type, manufacturer, region, depot_location, route_type, asset_age_years,
       utilization_rate_pct, active_fault_code_count, critical_fault_code_flag, open_recall_flag,
       unscheduled_repair_count_last_12m, days_since_last_maintenance, downtime_hours_last_12m,
       total_maintenance_cost_lifetime_usd, predicted_probability, predicted_class, risk_tier,
       model_version, scored_at, failure_within_30d AS actual_failure_within_30d
FROM current_assets LEFT JOIN fleet_failure_scores USING (asset_id)
