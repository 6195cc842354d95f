WITH current_assets AS (
    SELECT DISTINCT * FROM fleet_health
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM fleet_health)
)
SELECT model_version, count(*) AS scored_assets, avg(correct) AS accuracy,
       avg(correct) FILTER (predicted_class = 1) AS precision,
       avg(correct) FILTER (failure_within_30d = 1) AS recall
FROM (
    SELECT *, coalesce(predicted_class = failure_within_30d, false)::INT AS correct
    FROM current_assets LEFT JOIN fleet_failure_scores USING (asset_id)
)
GROUP BY ALL
