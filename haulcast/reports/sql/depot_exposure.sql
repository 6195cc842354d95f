WITH current_assets AS (
    SELECT DISTINCT *, downtime_hours_last_12m IS NOT NULL AND downtime_events_last_12m > 0 AS timed
    FROM fleet_health
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM fleet_health)
),
priced AS (
    SELECT asset_id, depot_location,
           CASE WHEN timed THEN downtime_hours_last_12m / downtime_events_last_12m
                ELSE sum(downtime_hours_last_12m) FILTER (timed) OVER depot
                     / sum(downtime_events_last_12m) FILTER (timed) OVER depot END AS hours_down,
           coalesce(avg_repair_cost_last_12m_usd, avg(avg_repair_cost_last_12m_usd) OVER depot) AS cost
    FROM current_assets
    WINDOW depot AS (PARTITION BY depot_location)
)
SELECT depot_location, count(*) AS asset_count, count(predicted_probability) AS scored_assets,
       sum(predicted_probability)::DOUBLE AS expected_failures,
       sum(predicted_probability * hours_down) AS expected_downtime_hours,
       sum(predicted_probability * cost) AS expected_repair_cost_usd
FROM priced LEFT JOIN fleet_failure_scores USING (asset_id)
GROUP BY depot_location
