WITH outcomes AS (
    SELECT DISTINCT asset_id, snapshot_date, model_version, raw_score, raw_score > 0.5 AS alerted,
                    failure_within_30d = 1 AS failed
    FROM model_outputs JOIN fleet_health USING (asset_id, snapshot_date)
    WHERE raw_score BETWEEN 0 AND 1 AND failure_within_30d IN (0, 1)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_version ORDER BY raw_score)
              + (count(*) OVER (PARTITION BY model_version, raw_score) - 1) / 2 AS mid_rank
    FROM outcomes
)
SELECT model_version, count(*) AS row_count, count(*) FILTER (failed) AS failures,
       avg((alerted = failed)::INT) AS accuracy,
       avg(failed::INT) FILTER (alerted) AS precision,
       avg(alerted::INT) FILTER (failed) AS recall,
       2 * count(*) FILTER (alerted AND failed) / nullif(count(*) FILTER (alerted) + failures, 0)
           AS f1,
       (sum(mid_rank) FILTER (failed) - failures * (failures + 1) / 2)
           / nullif(failures * (row_count - failures), 0) AS roc_auc
FROM ranked
GROUP BY model_version
