WITH posted AS (
    SELECT sku_id, center_name, demand_date, sum(quantity) AS units, bool_or(on_promotion) AS offer
    FROM (SELECT DISTINCT * FROM sku_demand)
    GROUP BY ALL
),
calendar AS (
    SELECT sku_id, center_name, unnest(generate_series(
               min(demand_date), (SELECT max(demand_date) FROM posted), INTERVAL 1 DAY
           ))::DATE AS demand_date
    FROM posted
    GROUP BY sku_id, center_name
),
days AS (
    SELECT sku_id, center_name, demand_date, coalesce(units, 0)::BIGINT AS demand,
           coalesce(offer, false) AS promoted
    FROM calendar LEFT JOIN posted USING (sku_id, center_name, demand_date)
)
SELECT *, isodow(demand_date)::INT AS day_of_week, month(demand_date)::INT AS month_of_year,
       (sum(demand) OVER (series ROWS 6 PRECEDING))::BIGINT AS past_7,
       (sum(demand) OVER (series ROWS 29 PRECEDING))::BIGINT AS past_30,
       CASE WHEN demand_date + 7 <= max(demand_date) OVER () THEN
           sum(demand) OVER (series ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
       END::BIGINT AS next_7,
       CASE WHEN demand_date + 14 <= max(demand_date) OVER () THEN
           sum(demand) OVER (series ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING)
       END::BIGINT AS next_14,
       CASE WHEN demand_date + 30 <= max(demand_date) OVER () THEN
           sum(demand) OVER (series ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING)
       END::BIGINT AS next_30
FROM days
WINDOW series AS (PARTITION BY sku_id, center_name ORDER BY demand_date)
