SELECT DISTINCT customer_id, product_id, category, order_date < '2025-10-01' AS is_before
FROM order_lines
JOIN shop_products USING (product_id)
