WITH parcels AS (
    SELECT *, CASE WHEN delivered_at >= shipped_at THEN delivered_at > promised_at END AS was_late,
           damage_type <> 'none' AS was_damaged
    FROM (SELECT DISTINCT * FROM shipments)
),
offers AS (
    SELECT origin_hub, destination_hub, carrier_name, count(was_late) AS timed,
           count(*) FILTER (was_late) / count(was_late) AS late_share
    FROM parcels
    WHERE origin_hub IS NOT NULL AND destination_hub IS NOT NULL AND carrier_name IS NOT NULL
    GROUP BY ALL
    HAVING timed >= 5
)
SELECT *, count(*) OVER route AS candidates
FROM offers
WINDOW route AS (PARTITION BY origin_hub, destination_hub)
QUALIFY row_number() OVER (route ORDER BY late_share, timed DESC, carrier_name) = 1
