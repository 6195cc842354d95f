SELECT child_table, asset_id, count(*) AS orphan_rows
FROM (
    SELECT 'fleet_failure_scores' AS child_table, asset_id FROM fleet_failure_scores
    UNION ALL
    SELECT 'human_review_feedback', asset_id FROM human_review_feedback
) ANTI JOIN fleet_health USING (asset_id)
WHERE asset_id IS NOT NULL
GROUP BY ALL
