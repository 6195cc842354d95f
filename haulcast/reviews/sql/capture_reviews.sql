SELECT * FROM human_review_feedback
WHERE asset_id IS NULL OR asset_id IN (SELECT asset_id FROM fleet_health)
