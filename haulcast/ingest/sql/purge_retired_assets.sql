WITH assets AS (
    SELECT asset_id,
           max(snapshot_date) < (SELECT max(snapshot_date) FROM fleet_health) AS retired,
           count(DISTINCT snapshot_date) AS history_rows
    FROM fleet_health
    GROUP BY asset_id
)
SELECT * FROM fleet_failure_scores JOIN assets USING (asset_id)
WHERE NOT retired OR asset_id IN (SELECT asset_id FROM human_review_feedback)
