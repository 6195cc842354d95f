WITH outcomes AS (
    SELECT DISTINCT asset_id, snapshot_date, model_version, raw_score, raw_score > 0.5 AS alerted,
                    failure_within_30d = 1 AS failed
    FROM model_outputs JOIN fleet_health USING (asset_id, snapshot_date)
    WHERE raw_score BETWEEN 0 AND 1 AND failure_within_30d IN (0, 1)
),
hashed AS (
    SELECT *,
           xor(('0x' || left(md5(asset_id), 8))::BIGINT, 2147483648) - 2147483648 AS hash,
           hash % 100 BETWEEN 70 AND 84 AS in_validation, hash % 100 >= 85 AS in_test
    FROM outcomes
),
versions AS (
    SELECT model_version,
           avg(alerted::INT) FILTER (failed AND in_validation) AS validation_recall,
           avg(failed::INT) FILTER (alerted AND in_validation) AS validation_precision,
           avg(alerted::INT) FILTER (failed AND in_test) AS test_recall,
           avg(failed::INT) FILTER (alerted AND in_test) AS test_precision
    FROM hashed
    GROUP BY model_version
)
SELECT *,
       model_version IS NOT DISTINCT FROM (
           SELECT model_version FROM versions WHERE validation_recall >= 0.85
           ORDER BY validation_precision DESC, model_version LIMIT 1
       ) AS chosen,
       coalesce(test_recall >= 0.85, false) AS meets_floor
FROM versions
