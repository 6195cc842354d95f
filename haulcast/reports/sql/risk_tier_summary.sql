WITH current_assets AS (
    SELECT DISTINCT * FROM fleet_health
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM fleet_health)
)
SELECT region, asset_type, risk_tier, count(*) AS asset_count,
       round(((sum(predicted_probability) * 1000000)::HUGEINT
              // count(predicted_probability))::DECIMAL(30, 0) * 0.000001, 4)::DECIMAL(6, 4)
           AS avg_predicted_probability,
       rank() OVER (ORDER BY count(*) DESC) AS size_rank
FROM current_assets LEFT JOIN fleet_failure_scores USING (asset_id)
GROUP BY region, asset_type, risk_tier
