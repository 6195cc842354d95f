WITH outcomes AS (
    SELECT DISTINCT asset_id, snapshot_date, model_version, raw_score, raw_score > 0.5 AS alerted,
                    failure_within_30d = 1 AS failed
    FROM model_outputs JOIN fleet_health USING (asset_id, snapshot_date)
    WHERE raw_score BETWEEN 0 AND 1 AND failure_within_30d IN (0, 1)
)
SELECT model_version,
       CASE WHEN raw_score >= 0.60 THEN 'Critical' WHEN raw_score >= 0.35 THEN 'High'
            WHEN raw_score >= 0.15 THEN 'Medium' ELSE 'Low' END AS risk_tier,
       count(*) AS row_count, count(*) FILTER (failed) AS failures, avg(raw_score) AS mean_score,
       avg(failed::INT) AS failure_rate,
       failures / nullif(sum(failures) OVER (PARTITION BY model_version), 0) AS failure_capture
FROM outcomes
GROUP BY model_version, risk_tier
