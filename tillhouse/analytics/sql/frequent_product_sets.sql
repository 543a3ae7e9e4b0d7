WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items
),
occurrences(order_id, products) AS (
    SELECT order_id, [product_id] FROM members
    UNION ALL
    SELECT o.order_id, list_append(o.products, m.product_id)
    FROM occurrences o
    JOIN members m ON m.order_id = o.order_id AND m.product_id > o.products[-1]
    QUALIFY count(*) OVER (PARTITION BY o.products, m.product_id)
        >= (SELECT greatest(5, count(DISTINCT order_id) / 500) FROM members)
)
SELECT
    array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size, count(*) AS basket_count,
    basket_count / (SELECT count(DISTINCT order_id) FROM members) AS support
FROM occurrences
WHERE len(products) > 1
GROUP BY products
