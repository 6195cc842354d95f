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
),
levels AS (
    SELECT sku_id, center_name, avg(demand) AS mean_daily,
           coalesce(stddev_samp(demand), 0) AS stddev_daily,
           1.65 * stddev_daily * sqrt(7) AS safety_stock,
           7 * mean_daily + safety_stock AS reorder_point
    FROM days
    WHERE demand_date > (SELECT max(demand_date) FROM posted) - 730
    GROUP BY sku_id, center_name
),
stock AS (
    SELECT DISTINCT ON (sku_id, center_name) sku_id, center_name, on_hand_units
    FROM sku_demand
    WHERE on_hand_units IS NOT NULL
    ORDER BY sku_id, center_name, demand_date DESC, posting_id DESC
)
SELECT *, on_hand_units < round(reorder_point, 9) AS reorder
FROM levels LEFT JOIN stock USING (sku_id, center_name)
