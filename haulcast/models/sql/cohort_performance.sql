WITH outcomes AS (
    SELECT DISTINCT asset_id, snapshot_date, asset_type, model_version, raw_score,
                    raw_score > 0.5 AS alerted, failure_within_30d = 1 AS failed
    FROM model_outputs JOIN fleet_health USING (asset_id, snapshot_date)
    WHERE raw_score BETWEEN 0 AND 1 AND failure_within_30d IN (0, 1)
)
SELECT model_version, asset_type, count(*) AS row_count, count(*) FILTER (failed) AS failures,
       avg((alerted = failed)::INT) AS accuracy,
       avg(failed::INT) FILTER (alerted) AS precision,
       avg(alerted::INT) FILTER (failed) AS recall,
       avg(raw_score - failed::INT) AS score_bias
FROM outcomes
WHERE (xor(('0x' || left(md5(asset_id), 8))::BIGINT, 2147483648) - 2147483648) % 100 >= 70
GROUP BY ALL
