WITH parcels AS (
    SELECT *, CASE WHEN delivered_at >= shipped_at THEN delivered_at > promised_at END AS was_late,
           damage_type <> 'none' AS was_damaged
    FROM (SELECT DISTINCT * FROM shipments)
)
SELECT carrier_name, date_trunc('month', make_timestamp(epoch_us(shipped_at)))::DATE AS month_start,
       count(*) AS shipment_count,
       coalesce(max(count(*)) OVER (
           PARTITION BY carrier_name ORDER BY month_start
           RANGE BETWEEN INTERVAL 31 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
       ), 0) AS previous_count,
       avg((NOT was_late)::INT) AS on_time_share, avg(was_damaged::INT) AS damage_share,
       sum(billed_cost_usd) FILTER (priced) / sum(quoted_cost_usd) FILTER (priced) AS cost_ratio
FROM (SELECT *, billed_cost_usd IS NOT NULL AND quoted_cost_usd > 0 AS priced FROM parcels)
WHERE carrier_name IS NOT NULL
GROUP BY carrier_name, month_start
