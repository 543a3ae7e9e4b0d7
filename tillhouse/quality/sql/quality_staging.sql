SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    VALUES
        ('stg_customers', 'unique', 'customer_id',
            (SELECT count(*) FROM (SELECT 1 FROM stg_customers GROUP BY customer_id HAVING count(customer_id) > 1))),
        ('stg_customers', 'not_null', 'customer_id', (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL)),
        ('stg_products', 'unique', 'product_id',
            (SELECT count(*) FROM (SELECT 1 FROM stg_products GROUP BY product_id HAVING count(product_id) > 1))),
        ('stg_products', 'not_null', 'product_id', (SELECT count(*) FROM stg_products WHERE product_id IS NULL)),
        ('stg_orders', 'unique', 'order_id',
            (SELECT count(*) FROM (SELECT 1 FROM stg_orders GROUP BY order_id HAVING count(order_id) > 1))),
        ('stg_orders', 'not_null', 'order_id', (SELECT count(*) FROM stg_orders WHERE order_id IS NULL)),
        ('stg_order_items', 'unique', 'order_item_id',
            (SELECT count(*) FROM (SELECT 1 FROM stg_order_items
                GROUP BY order_item_id HAVING count(order_item_id) > 1))),
        ('stg_order_items', 'not_null', 'order_item_id',
            (SELECT count(*) FROM stg_order_items WHERE order_item_id IS NULL)),
        ('stg_web_events', 'unique', 'event_id',
            (SELECT count(*) FROM (SELECT 1 FROM stg_web_events GROUP BY event_id HAVING count(event_id) > 1))),
        ('stg_web_events', 'not_null', 'event_id', (SELECT count(*) FROM stg_web_events WHERE event_id IS NULL)),
        ('int_order_items_enriched', 'unique', 'order_item_id',
            (SELECT count(*) FROM (SELECT 1 FROM int_order_items_enriched
                GROUP BY order_item_id HAVING count(order_item_id) > 1))),
        ('int_order_items_enriched', 'not_null', 'order_item_id',
            (SELECT count(*) FROM int_order_items_enriched WHERE order_item_id IS NULL)),
        ('stg_customers', 'not_null', 'email', (SELECT count(*) FROM stg_customers WHERE email IS NULL)),
        ('stg_products', 'not_null', 'list_price_usd',
            (SELECT count(*) FROM stg_products WHERE list_price_usd IS NULL)),
        ('stg_orders', 'not_null', 'customer_id', (SELECT count(*) FROM stg_orders WHERE customer_id IS NULL)),
        ('stg_order_items', 'not_null', 'order_id', (SELECT count(*) FROM stg_order_items WHERE order_id IS NULL)),
        ('stg_marketing_spend', 'not_null', 'channel',
            (SELECT count(*) FROM stg_marketing_spend WHERE channel IS NULL)),
        ('stg_fx_rates', 'not_null', 'rate_to_usd', (SELECT count(*) FROM stg_fx_rates WHERE rate_to_usd IS NULL)),
        ('int_fx_daily_rates', 'not_null', 'rate_to_usd',
            (SELECT count(*) FROM int_fx_daily_rates WHERE rate_to_usd IS NULL)),
        ('int_order_items_enriched', 'not_null', 'gross_amount_usd',
            (SELECT count(*) FROM int_order_items_enriched WHERE gross_amount_usd IS NULL)),
        ('stg_orders', 'relationships', 'customer_id',
            (SELECT count(customer_id) FROM stg_orders ANTI JOIN stg_customers USING (customer_id))),
        ('stg_order_items', 'relationships', 'order_id',
            (SELECT count(order_id) FROM stg_order_items ANTI JOIN stg_orders USING (order_id))),
        ('stg_order_items', 'relationships', 'product_id',
            (SELECT count(product_id) FROM stg_order_items ANTI JOIN stg_products USING (product_id))),
        ('stg_orders', 'accepted_values', 'order_status',
            (SELECT count(DISTINCT order_status) FROM stg_orders
             WHERE order_status NOT IN ('placed', 'shipped', 'delivered', 'cancelled', 'returned')))
) counted(model, check_name, column_name, failures)
