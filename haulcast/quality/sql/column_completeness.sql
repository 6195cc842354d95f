SELECT day AS snapshot_date, kind AS asset_type, column_name, count(*) AS row_count,
       count(*) FILTER (NOT filled) AS null_count, avg(filled::INT) AS filled_share
FROM (
    SELECT snapshot_date AS day, asset_type AS kind,
           COLUMNS(* EXCLUDE (load_batch_id, loaded_at, snapshot_date)) IS NOT NULL
    FROM fleet_health_snapshot
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (day, kind))))
GROUP BY ALL
