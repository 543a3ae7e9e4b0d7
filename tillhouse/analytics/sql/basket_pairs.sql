WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM shop_order_items)
)
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count,
    pair_count / a.baskets AS confidence_a_to_b, pair_count / b.baskets AS confidence_b_to_a,
    pair_count * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a
JOIN members b ON b.order_id = a.order_id AND b.product_id > a.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING pair_count >= 3
