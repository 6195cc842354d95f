SELECT asset_id, snapshot_date, count(*) AS landed_rows,
       nullif(concat_ws(',',
           CASE WHEN count(*) > 1 THEN 'duplicate_asset_id' END,
           CASE WHEN min(utilization_rate_pct) < 0 OR max(utilization_rate_pct) > 100
                THEN 'invalid_utilization_pct' END,
           CASE WHEN count(asset_type) < count(*) THEN 'missing_asset_type' END,
           CASE WHEN count(asset_class) < count(*) THEN 'unknown_asset_type' END
       ), '') AS rules,
       rules IS NULL AS curated
FROM fleet_health_snapshot LEFT JOIN dim_asset_type USING (asset_type)
GROUP BY asset_id, snapshot_date
