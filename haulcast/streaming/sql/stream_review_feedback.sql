WITH verdicts AS (
    SELECT DISTINCT ON (asset_id) asset_id, review_id, reviewer_override_class, reviewed_at
    FROM human_review_feedback
    WHERE reviewer_override_class IN (0, 1)
    ORDER BY asset_id, reviewed_at DESC NULLS LAST, review_id DESC
)
SELECT *
FROM (SELECT asset_id, count(*) AS review_count FROM human_review_feedback GROUP BY ALL)
LEFT JOIN verdicts USING (asset_id)
WHERE asset_id IN (SELECT asset_id FROM fleet_health)
