WITH tiered AS (
    SELECT DISTINCT *,
           CASE WHEN raw_score >= 0.60 THEN 'Critical' WHEN raw_score >= 0.35 THEN 'High'
                WHEN raw_score >= 0.15 THEN 'Medium' ELSE 'Low' END AS risk_tier
    FROM model_outputs
    WHERE raw_score BETWEEN 0 AND 1
),
entries AS (
    SELECT model_version, snapshot_date, risk_tier, count(*) AS asset_count,
           avg(raw_score) AS avg_probability,
           max(max(scored_at)) OVER (PARTITION BY model_version, snapshot_date) AS logged_at
    FROM tiered
    GROUP BY model_version, snapshot_date, risk_tier
)
SELECT (row_number() OVER (
           ORDER BY logged_at DESC, snapshot_date DESC, model_version, risk_tier
       ))::INT AS list_position,
       *
FROM entries
QUALIFY list_position <= 10
