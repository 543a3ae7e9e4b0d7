SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    VALUES
        ('shop_customers', 'not_null', 'customer_id', (SELECT count(*) FROM shop_customers WHERE customer_id IS NULL)),
        ('shop_customers', 'not_null', 'first_name', (SELECT count(*) FROM shop_customers WHERE first_name IS NULL)),
        ('shop_customers', 'not_null', 'last_name', (SELECT count(*) FROM shop_customers WHERE last_name IS NULL)),
        ('shop_customers', 'not_null', 'email', (SELECT count(*) FROM shop_customers WHERE email IS NULL)),
        ('shop_customers', 'not_null', 'country', (SELECT count(*) FROM shop_customers WHERE country IS NULL)),
        ('shop_customers', 'not_null', 'created_at', (SELECT count(*) FROM shop_customers WHERE created_at IS NULL)),
        ('shop_products', 'not_null', 'product_id', (SELECT count(*) FROM shop_products WHERE product_id IS NULL)),
        ('shop_products', 'not_null', 'product_name', (SELECT count(*) FROM shop_products WHERE product_name IS NULL)),
        ('shop_products', 'not_null', 'category', (SELECT count(*) FROM shop_products WHERE category IS NULL)),
        ('shop_products', 'not_null', 'price_usd', (SELECT count(*) FROM shop_products WHERE price_usd IS NULL)),
        ('shop_products', 'not_null', 'created_at', (SELECT count(*) FROM shop_products WHERE created_at IS NULL)),
        ('shop_orders', 'not_null', 'order_id', (SELECT count(*) FROM shop_orders WHERE order_id IS NULL)),
        ('shop_orders', 'not_null', 'customer_id', (SELECT count(*) FROM shop_orders WHERE customer_id IS NULL)),
        ('shop_orders', 'not_null', 'order_date', (SELECT count(*) FROM shop_orders WHERE order_date IS NULL)),
        ('shop_orders', 'not_null', 'status', (SELECT count(*) FROM shop_orders WHERE status IS NULL)),
        ('shop_orders', 'not_null', 'currency', (SELECT count(*) FROM shop_orders WHERE currency IS NULL)),
        ('shop_order_items', 'not_null', 'order_item_id',
            (SELECT count(*) FROM shop_order_items WHERE order_item_id IS NULL)),
        ('shop_order_items', 'not_null', 'order_id', (SELECT count(*) FROM shop_order_items WHERE order_id IS NULL)),
        ('shop_order_items', 'not_null', 'product_id',
            (SELECT count(*) FROM shop_order_items WHERE product_id IS NULL)),
        ('shop_order_items', 'not_null', 'quantity', (SELECT count(*) FROM shop_order_items WHERE quantity IS NULL)),
        ('shop_order_items', 'not_null', 'unit_price_usd',
            (SELECT count(*) FROM shop_order_items WHERE unit_price_usd IS NULL)),
        ('shop_customers', 'unique', 'customer_id',
            (SELECT count(*) FROM (SELECT 1 FROM shop_customers GROUP BY customer_id HAVING count(customer_id) > 1))),
        ('shop_products', 'unique', 'product_id',
            (SELECT count(*) FROM (SELECT 1 FROM shop_products GROUP BY product_id HAVING count(product_id) > 1))),
        ('shop_orders', 'unique', 'order_id',
            (SELECT count(*) FROM (SELECT 1 FROM shop_orders GROUP BY order_id HAVING count(order_id) > 1))),
        ('shop_order_items', 'unique', 'order_item_id',
            (SELECT count(*) FROM (SELECT 1 FROM shop_order_items
                GROUP BY order_item_id HAVING count(order_item_id) > 1))),
        ('shop_customers', 'unique', 'email',
            (SELECT count(*) FROM (SELECT 1 FROM shop_customers GROUP BY email HAVING count(email) > 1))),
        ('shop_orders', 'relationships', 'customer_id',
            (SELECT count(customer_id) FROM shop_orders ANTI JOIN shop_customers USING (customer_id))),
        ('shop_order_items', 'relationships', 'order_id',
            (SELECT count(order_id) FROM shop_order_items ANTI JOIN shop_orders USING (order_id))),
        ('shop_order_items', 'relationships', 'product_id',
            (SELECT count(product_id) FROM shop_order_items ANTI JOIN shop_products USING (product_id)))
) counted(table_name, check_name, column_name, failures)
