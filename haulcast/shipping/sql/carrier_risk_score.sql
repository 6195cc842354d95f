WITH parcels AS (
    SELECT *, CASE WHEN delivered_at >= shipped_at THEN delivered_at > promised_at END AS was_late,
           damage_type <> 'none' AS was_damaged
    FROM (SELECT DISTINCT * FROM shipments)
),
carriers AS (
    SELECT carrier_name, count(*) AS shipment_count, avg(was_late::INT) AS delay_risk,
           avg(was_damaged::INT) AS quality_risk,
           sum(abs(billed_cost_usd - quoted_cost_usd)) FILTER (priced)
               / sum(quoted_cost_usd) FILTER (priced) AS cost_variance
    FROM (SELECT *, billed_cost_usd IS NOT NULL AND quoted_cost_usd > 0 AS priced FROM parcels)
    WHERE carrier_name IS NOT NULL
    GROUP BY ALL
    HAVING shipment_count >= 20
)
SELECT *,
       0.5 * coalesce((delay_risk - min(delay_risk) OVER ())
           / nullif(max(delay_risk) OVER () - min(delay_risk) OVER (), 0), 0)
       + 0.3 * coalesce((quality_risk - min(quality_risk) OVER ())
           / nullif(max(quality_risk) OVER () - min(quality_risk) OVER (), 0), 0)
       + 0.2 * coalesce((cost_variance - min(cost_variance) OVER ())
           / nullif(max(cost_variance) OVER () - min(cost_variance) OVER (), 0), 0) AS risk_score,
       round(risk_score, 9) >= 0.6 AS escalate
FROM carriers
