SELECT 'shop_orders' AS child_table, 'customer_id' AS column_name, order_id AS child_id, customer_id AS missing_id
FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
UNION ALL
SELECT 'web_events', 'customer_id', event_id, customer_id
FROM web_events ANTI JOIN shop_customers USING (customer_id)
WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'shop_order_items', 'order_id', order_item_id, order_id
FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
UNION ALL
SELECT 'shop_order_items', 'product_id', order_item_id, product_id
FROM shop_order_items ANTI JOIN shop_products USING (product_id)
