SELECT asset_id, snapshot_date, column_name, bad_value
FROM fleet_health_snapshot UNPIVOT (bad_value FOR column_name IN (
    utilization_rate_pct, load_factor_pct, brake_wear_pct, telematics_data_completeness_pct,
    inspection_pass_rate_pct_last_12m
))
WHERE bad_value NOT BETWEEN 0 AND 100
