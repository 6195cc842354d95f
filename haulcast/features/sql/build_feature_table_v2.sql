-- The ratio is divided as integers, because DuckDB divides decimals as doubles.
SELECT asset_id, snapshot_date, asset_class,
       round(((total_maintenance_cost_lifetime_usd * 100)::HUGEINT * 100000
              // nullif((purchase_cost_usd::DECIMAL(20, 2) * 100)::HUGEINT, 0)
             )::DECIMAL(30, 0) * 0.00001, 4)::DECIMAL(19, 4) AS lifetime_cost_ratio,
       ((active_fault_code_count - avg(active_fault_code_count) OVER cohort)
        / nullif(stddev_samp(active_fault_code_count) OVER cohort, 0)
       )::DECIMAL(28, 10)::DECIMAL(18, 3) AS fault_codes_z_within_class,
       (ntile(5) OVER (
           PARTITION BY snapshot_date, asset_type
           ORDER BY asset_age_years DESC NULLS FIRST, asset_id
       ))::INT AS age_quintile_within_type
FROM (SELECT DISTINCT * FROM fleet_health) LEFT JOIN dim_asset_type USING (asset_type)
WINDOW cohort AS (PARTITION BY snapshot_date, asset_class)
