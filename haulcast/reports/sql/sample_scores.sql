SELECT asset_id, risk_tier, predicted_probability, scored_at
FROM fleet_failure_scores
ORDER BY asset_id
LIMIT 20
