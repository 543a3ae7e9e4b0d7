WITH weeks AS (
    SELECT
        category, product_id, ln(sum(quantity)) AS y,
        ln(((sum(gross_amount_usd) * 200)::HUGEINT + sum(quantity)) // (2 * sum(quantity)) / 100) AS x
    FROM order_lines
    JOIN shop_products USING (product_id)
    WHERE quantity > 0 AND unit_price_usd > 0
    GROUP BY category, product_id, date_trunc('week', order_date)
),
centred AS (
    SELECT
        category, product_id, x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy,
        x > min(x) OVER product AS varies
    FROM weeks
    WINDOW product AS (PARTITION BY product_id)
)
SELECT
    category, count(DISTINCT product_id) AS product_count, count(*) AS observation_count,
    if(bool_or(varies), sum(dx * dy) / sum(dx * dx), NULL) AS elasticity
FROM centred
GROUP BY category
