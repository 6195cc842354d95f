WITH tiered AS (
    SELECT DISTINCT *,
           CASE WHEN raw_score >= 0.60 THEN 'Critical' WHEN raw_score >= 0.35 THEN 'High'
                WHEN raw_score >= 0.15 THEN 'Medium' ELSE 'Low' END AS risk_tier
    FROM model_outputs
    WHERE raw_score BETWEEN 0 AND 1
)
SELECT *, count(*) AS asset_count
FROM (
    SELECT model_version, snapshot_date,
           lag(risk_tier) OVER (PARTITION BY asset_id, model_version ORDER BY snapshot_date)
               AS from_tier,
           risk_tier AS to_tier
    FROM tiered
)
GROUP BY ALL
