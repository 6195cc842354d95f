WITH current_assets AS (
    SELECT DISTINCT * FROM fleet_health
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM fleet_health)
)
SELECT asset_id, depot_location, risk_tier, predicted_probability, scored_at,
       count(review_id) AS review_count, max(reviewed_at) AS last_reviewed_at
FROM current_assets
JOIN fleet_failure_scores USING (asset_id)
LEFT JOIN human_review_feedback USING (asset_id)
WHERE risk_tier IN ('Critical', 'High')
GROUP BY ALL
HAVING count(*) FILTER (reviewed_at >= scored_at) = 0
