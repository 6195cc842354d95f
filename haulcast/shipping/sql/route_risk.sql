SELECT origin_hub, destination_hub, count(*) AS shipment_count,
       quantile_cont(hours, 0.1) AS p10_hours, quantile_cont(hours, 0.5) AS p50_hours,
       quantile_cont(hours, 0.9) AS p90_hours, count(promised_at) AS timed,
       count(*) FILTER (delivered_at > promised_at) AS late, late / nullif(timed, 0) AS late_share
FROM (
    SELECT DISTINCT *, (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3.6e9 AS hours
    FROM shipments
)
WHERE hours >= 0
GROUP BY origin_hub, destination_hub
