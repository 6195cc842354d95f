WITH parcels AS (
    SELECT *, CASE WHEN delivered_at >= shipped_at THEN delivered_at > promised_at END AS was_late,
           damage_type <> 'none' AS was_damaged
    FROM (SELECT DISTINCT * FROM shipments)
)
SELECT carrier_name, date_trunc('week', make_timestamp(epoch_us(delivered_at)))::DATE AS week_start,
       count(*) AS delivered, count(was_late) AS timed, count(*) FILTER (was_late) AS late,
       count(was_damaged) AS inspected, count(*) FILTER (was_damaged) AS damaged,
       (timed >= 5 AND 4 * late > timed) OR (inspected >= 5 AND 5 * damaged > inspected) AS warning
FROM parcels
WHERE carrier_name IS NOT NULL AND delivered_at >= shipped_at
GROUP BY carrier_name, week_start
