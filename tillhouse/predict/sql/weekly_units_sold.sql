SELECT p.product_id, week_start, coalesce(sum(quantity), 0) AS actual_units
FROM (SELECT product_id, DATE '2025-12-01' + unnest([0, 7, 14, 21]) AS week_start FROM shop_products) p
LEFT JOIN order_lines l ON l.product_id = p.product_id AND order_date BETWEEN week_start AND week_start + 6
GROUP BY ALL
