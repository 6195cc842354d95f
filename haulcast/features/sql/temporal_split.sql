SELECT DISTINCT asset_id, snapshot_date, failure_within_30d,
       CASE WHEN snapshot_date <= DATE '2026-01-30' THEN 'train'
            WHEN snapshot_date BETWEEN DATE '2026-03-01' AND DATE '2026-04-01' THEN 'validation'
            WHEN snapshot_date >= DATE '2026-05-01' THEN 'test'
            ELSE 'gap' END AS data_split
FROM fleet_health
