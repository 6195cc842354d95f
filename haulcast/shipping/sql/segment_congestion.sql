WITH legs AS (
    SELECT unnest(segments, recursive := true) FROM (SELECT DISTINCT * FROM shipments)
)
SELECT from_hub, to_hub, hour(make_timestamp(epoch_us(departed_at)))::INT AS hour_of_day,
       count(*) AS leg_count, avg(travel_minutes) AS mean_minutes,
       avg(congestion_index) AS mean_congestion, avg(travel_minutes) / any_value(usual) AS slowdown
FROM (
    SELECT *, avg(travel_minutes) OVER (PARTITION BY from_hub, to_hub) AS usual
    FROM legs
    WHERE from_hub IS NOT NULL AND to_hub IS NOT NULL AND departed_at IS NOT NULL
      AND travel_minutes > 0
)
GROUP BY ALL
