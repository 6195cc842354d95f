WITH outcomes AS (
    SELECT DISTINCT asset_id, snapshot_date, model_version, raw_score, raw_score > 0.5 AS alerted,
                    failure_within_30d = 1 AS failed
    FROM model_outputs JOIN fleet_health USING (asset_id, snapshot_date)
    WHERE raw_score BETWEEN 0 AND 1 AND failure_within_30d IN (0, 1)
),
thresholds AS (
    SELECT model_version, raw_score AS cutoff, count(*) OVER at_or_above AS flagged_rows,
           flagged_rows / count(*) OVER whole AS flagged_share,
           sum(failed::INT) OVER at_or_above / nullif(sum(failed::INT) OVER whole, 0) AS recall,
           avg(failed::INT) OVER at_or_above AS precision
    FROM outcomes
    WINDOW whole AS (PARTITION BY model_version),
           at_or_above AS (PARTITION BY model_version ORDER BY raw_score DESC)
)
SELECT DISTINCT ON (model_version) * FROM thresholds
WHERE recall >= 0.85
ORDER BY model_version, cutoff DESC
