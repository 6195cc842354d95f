WITH steps AS (
    SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM fleet_health)
    QUALIFY earlier IS NOT NULL
),
a AS (SELECT DISTINCT * FROM fleet_health JOIN steps ON snapshot_date = earlier),
b AS (SELECT DISTINCT * FROM fleet_health JOIN steps ON snapshot_date = later)
SELECT asset_id, later AS snapshot_date, earlier AS previous_date,
       CASE WHEN a.asset_id IS NULL THEN 'added' WHEN b.asset_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE change_type WHEN 'changed' THEN concat_ws(',',
           CASE WHEN a.asset_type IS DISTINCT FROM b.asset_type
                THEN 'asset_type' END,
           CASE WHEN a.asset_subtype_model IS DISTINCT FROM b.asset_subtype_model
                THEN 'asset_subtype_model' END,
           CASE WHEN a.manufacturer IS DISTINCT FROM b.manufacturer
                THEN 'manufacturer' END,
           CASE WHEN a.region IS DISTINCT FROM b.region
                THEN 'region' END,
           CASE WHEN a.depot_location IS DISTINCT FROM b.depot_location
                THEN 'depot_location' END,
           CASE WHEN a.in_service_date IS DISTINCT FROM b.in_service_date
                THEN 'in_service_date' END,
           CASE WHEN a.purchase_cost_usd IS DISTINCT FROM b.purchase_cost_usd
                THEN 'purchase_cost_usd' END
       ) END AS changed_columns
FROM a FULL JOIN b USING (asset_id, earlier, later)
WHERE changed_columns IS DISTINCT FROM ''
