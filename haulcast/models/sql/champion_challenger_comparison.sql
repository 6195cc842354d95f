WITH outcomes AS (
    SELECT DISTINCT asset_id, snapshot_date, model_version, raw_score, raw_score > 0.5 AS alerted,
                    failure_within_30d = 1 AS failed
    FROM model_outputs JOIN fleet_health USING (asset_id, snapshot_date)
    WHERE raw_score BETWEEN 0 AND 1 AND failure_within_30d IN (0, 1)
),
tiered AS (
    SELECT *, CASE WHEN raw_score >= 0.60 THEN 'Critical' WHEN raw_score >= 0.35 THEN 'High'
                   WHEN raw_score >= 0.15 THEN 'Medium' ELSE 'Low' END AS tier
    FROM outcomes
)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS shared_rows,
       count(*) FILTER (a.alerted = b.alerted) AS same_class,
       count(*) FILTER (a.tier = b.tier) AS same_tier,
       count(*) FILTER (a.alerted = a.failed AND b.alerted <> b.failed) AS only_a_right,
       count(*) FILTER (a.alerted <> a.failed AND b.alerted = b.failed) AS only_b_right,
       avg(abs(a.raw_score - b.raw_score)) AS mean_score_gap
FROM tiered AS a JOIN tiered AS b USING (asset_id, snapshot_date)
WHERE a.model_version < b.model_version
GROUP BY ALL
