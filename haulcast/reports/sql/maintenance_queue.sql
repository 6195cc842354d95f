WITH current_assets AS (
    SELECT DISTINCT * FROM fleet_health
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM fleet_health)
)
SELECT asset_id, depot_location, risk_tier, predicted_probability,
       CASE risk_tier WHEN 'Critical' THEN 'inspect_now' WHEN 'High' THEN 'within_7_days'
                      WHEN 'Medium' THEN 'within_30_days' ELSE 'standard_cycle' END AS action,
       make_timestamp(epoch_us(scored_at))::DATE
           + CASE risk_tier WHEN 'Critical' THEN 0 WHEN 'High' THEN 7 WHEN 'Medium' THEN 30 END
           AS due_date,
       row_number() OVER (
           PARTITION BY depot_location ORDER BY predicted_probability DESC NULLS LAST, asset_id
       ) AS depot_rank
FROM current_assets JOIN fleet_failure_scores USING (asset_id)
