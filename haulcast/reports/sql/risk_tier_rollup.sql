WITH current_assets AS (
    SELECT DISTINCT * FROM fleet_health
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM fleet_health)
)
SELECT breakdown, member, risk_tier, count(*) AS asset_count,
       count(*) / sum(count(*)) OVER (PARTITION BY breakdown, member) AS asset_share
FROM (
    SELECT unnest(['fleet', 'region', 'asset_type', 'depot_location']) AS breakdown,
           unnest([NULL, region, asset_type, depot_location]) AS member, risk_tier
    FROM current_assets LEFT JOIN fleet_failure_scores USING (asset_id)
)
GROUP BY breakdown, member, risk_tier
