WITH newest AS (
    SELECT DISTINCT ON (asset_id) *, CASE WHEN raw_score BETWEEN 0 AND 1 THEN raw_score END AS score
    FROM model_outputs
    ORDER BY asset_id, snapshot_date DESC, scored_at DESC, model_version DESC
)
SELECT * FROM fleet_failure_scores ANTI JOIN newest USING (asset_id)
UNION ALL
SELECT asset_id, newest.model_version, score::VARCHAR::DECIMAL(38, 30)::DECIMAL(6, 5),
       (score > 0.5)::SMALLINT,
       CASE WHEN score >= 0.60 THEN 'Critical' WHEN score >= 0.35 THEN 'High'
            WHEN score >= 0.15 THEN 'Medium' ELSE 'Low' END,
       top_contributing_feature, TIMESTAMPTZ '2026-09-01 12:00:00+00'
FROM newest LEFT JOIN fleet_failure_scores USING (asset_id)
