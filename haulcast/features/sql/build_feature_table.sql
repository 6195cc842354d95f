-- Ratios are divided as integers, because DuckDB divides decimals as doubles.
SELECT history.*, asset_class,
       (open_recall_flag IS NOT DISTINCT FROM 'Y')::INT AS open_recall_flag_num,
       (critical_fault_code_flag IS NOT DISTINCT FROM 'Y')::INT AS critical_fault_flag_num,
       round(((unscheduled_repair_count_last_12m::BIGINT * 100)::HUGEINT * 100000
              // nullif((total_maintenance_events_lifetime::DECIMAL(20, 2) * 100)::HUGEINT, 0)
             )::DECIMAL(30, 0) * 0.00001, 3)::DECIMAL(18, 3) AS unscheduled_repair_ratio,
       round(((avg_repair_cost_last_12m_usd * 100)::HUGEINT * 100000
              // nullif((purchase_cost_usd::DECIMAL(20, 2) * 100)::HUGEINT, 0)
             )::DECIMAL(30, 0) * 0.00001, 4)::DECIMAL(19, 4) AS repair_cost_to_asset_value_ratio,
       round(((downtime_hours_last_12m * 100)::HUGEINT * 100000
              // nullif((total_trips_last_90d::DECIMAL(20, 2) * 100)::HUGEINT, 0)
             )::DECIMAL(30, 0) * 0.00001, 3)::DECIMAL(18, 3) AS downtime_per_trip,
       round(((active_fault_code_count::BIGINT * 100)::HUGEINT * 100000
              // nullif((asset_age_years::DECIMAL(20, 2) * 100)::HUGEINT, 0)
             )::DECIMAL(30, 0) * 0.00001, 3)::DECIMAL(18, 3) AS fault_codes_per_age_year,
       ((active_fault_code_count - avg(active_fault_code_count) OVER cohort)
        / nullif(stddev_samp(active_fault_code_count) OVER cohort, 0)
       )::DECIMAL(28, 10)::DECIMAL(18, 3) AS fault_codes_z_within_type,
       (ntile(5) OVER (
           PARTITION BY snapshot_date
           ORDER BY days_since_last_maintenance DESC NULLS FIRST, asset_id
       ))::INT AS maintenance_recency_quintile,
       CASE WHEN hash % 100 >= 85 THEN 'test' WHEN hash % 100 >= 70 THEN 'validation'
            ELSE 'train' END AS data_split
FROM (SELECT DISTINCT * FROM fleet_health) AS history
LEFT JOIN dim_asset_type USING (asset_type),
LATERAL (
    SELECT xor(('0x' || left(md5(asset_id), 8))::BIGINT, 2147483648) - 2147483648 AS hash
)
WINDOW cohort AS (PARTITION BY snapshot_date, asset_type)
