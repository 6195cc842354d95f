WITH hashed AS (
    SELECT DISTINCT asset_id, snapshot_date, failure_within_30d,
           xor(('0x' || left(md5(asset_id), 8))::BIGINT, 2147483648) - 2147483648 AS hash
    FROM fleet_health
)
SELECT split_rule,
       CASE WHEN bucket >= 85 THEN 'test' WHEN bucket >= 70 THEN 'validation'
            ELSE 'train' END AS data_split,
       count(DISTINCT asset_id) AS asset_count, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM hashed) AS row_share,
       avg(failure_within_30d) FILTER (failure_within_30d IN (0, 1)) AS failure_rate
FROM (
    SELECT *, 'signed' AS split_rule, hash % 100 AS bucket FROM hashed
    UNION ALL
    SELECT *, 'non_negative', (hash % 100 + 100) % 100 FROM hashed
)
GROUP BY split_rule, data_split
