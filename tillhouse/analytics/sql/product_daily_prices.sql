WITH closing AS (
    SELECT order_date, product_id, unit_price_usd
    FROM order_lines
    WHERE unit_price_usd > 0 AND order_date <= (SELECT max(date_day) FROM calendar_days)
    QUALIFY row_number() OVER (PARTITION BY order_date, product_id ORDER BY ordered_at DESC, order_item_id DESC) = 1
)
SELECT g.date_day, g.product_id, c.unit_price_usd AS price_usd
FROM (
    SELECT unnest((SELECT list(date_day) FROM calendar_days)) AS date_day, product_id
    FROM (SELECT DISTINCT product_id FROM closing)
) g
ASOF LEFT JOIN closing c ON c.product_id = g.product_id AND c.order_date <= g.date_day
