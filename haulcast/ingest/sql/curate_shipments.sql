WITH judged AS (
    SELECT shipment_id, shipped_at::DATE AS ship_date,
           nullif(concat_ws(',',
               CASE WHEN delivered_at < shipped_at THEN 'delivered_before_shipped' END,
               CASE WHEN len([leg FOR leg IN segments IF leg.travel_minutes <= 0]) > 0
                    THEN 'invalid_leg_minutes' END,
               CASE WHEN quoted_cost_usd <= 0 THEN 'invalid_quote' END,
               CASE WHEN origin_hub IS NULL OR destination_hub IS NULL THEN 'missing_hub' END,
               CASE WHEN delivered_at IS NOT NULL AND coalesce(len(segments), 0) = 0
                    THEN 'missing_trace' END,
               CASE WHEN carrier_name IS NULL
                      OR carrier_name NOT IN (SELECT carrier_name FROM carrier_offers)
                    THEN 'unknown_carrier' END
           ), '') AS rules
    FROM shipments
)
SELECT shipment_id, ship_date, count(*) AS landed_rows, rules, rules IS NULL AS curated
FROM judged
GROUP BY shipment_id, ship_date, rules
