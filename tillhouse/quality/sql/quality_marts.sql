SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    VALUES
        ('dim_customers', 'unique', 'customer_key',
            (SELECT count(*) FROM (SELECT 1 FROM dim_customers GROUP BY customer_key HAVING count(customer_key) > 1))),
        ('dim_customers', 'not_null', 'customer_key', (SELECT count(*) FROM dim_customers WHERE customer_key IS NULL)),
        ('dim_customers', 'unique', 'customer_id',
            (SELECT count(*) FROM (SELECT 1 FROM dim_customers GROUP BY customer_id HAVING count(customer_id) > 1))),
        ('dim_customers', 'not_null', 'customer_id', (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL)),
        ('dim_products', 'unique', 'product_key',
            (SELECT count(*) FROM (SELECT 1 FROM dim_products GROUP BY product_key HAVING count(product_key) > 1))),
        ('dim_products', 'not_null', 'product_key', (SELECT count(*) FROM dim_products WHERE product_key IS NULL)),
        ('dim_products', 'unique', 'product_id',
            (SELECT count(*) FROM (SELECT 1 FROM dim_products GROUP BY product_id HAVING count(product_id) > 1))),
        ('dim_products', 'not_null', 'product_id', (SELECT count(*) FROM dim_products WHERE product_id IS NULL)),
        ('dim_dates', 'unique', 'date_key',
            (SELECT count(*) FROM (SELECT 1 FROM calendar_keys GROUP BY date_key HAVING count(date_key) > 1))),
        ('dim_dates', 'not_null', 'date_key', (SELECT count(*) FROM calendar_keys WHERE date_key IS NULL)),
        ('dim_dates', 'unique', 'date_day',
            (SELECT count(*) FROM (SELECT 1 FROM calendar_keys GROUP BY date_day HAVING count(date_day) > 1))),
        ('dim_dates', 'not_null', 'date_day', (SELECT count(*) FROM calendar_keys WHERE date_day IS NULL)),
        ('dim_channels', 'unique', 'channel_key',
            (SELECT count(*) FROM (SELECT 1 FROM dim_channels GROUP BY channel_key HAVING count(channel_key) > 1))),
        ('dim_channels', 'not_null', 'channel_key', (SELECT count(*) FROM dim_channels WHERE channel_key IS NULL)),
        ('dim_channels', 'unique', 'channel_name',
            (SELECT count(*) FROM (SELECT 1 FROM dim_channels GROUP BY channel_name HAVING count(channel_name) > 1))),
        ('dim_channels', 'not_null', 'channel_name', (SELECT count(*) FROM dim_channels WHERE channel_name IS NULL)),
        ('fct_order_items', 'unique', 'order_item_key',
            (SELECT count(*) FROM (SELECT 1 FROM fct_order_items
                GROUP BY order_item_key HAVING count(order_item_key) > 1))),
        ('fct_order_items', 'not_null', 'order_item_key',
            (SELECT count(*) FROM fct_order_items WHERE order_item_key IS NULL)),
        ('fct_orders', 'unique', 'order_key',
            (SELECT count(*) FROM (SELECT 1 FROM fct_orders GROUP BY order_key HAVING count(order_key) > 1))),
        ('fct_orders', 'not_null', 'order_key', (SELECT count(*) FROM fct_orders WHERE order_key IS NULL)),
        ('fct_marketing_spend', 'unique', 'marketing_spend_key',
            (SELECT count(*) FROM (SELECT 1 FROM fct_marketing_spend
                GROUP BY marketing_spend_key HAVING count(marketing_spend_key) > 1))),
        ('fct_marketing_spend', 'not_null', 'marketing_spend_key',
            (SELECT count(*) FROM fct_marketing_spend WHERE marketing_spend_key IS NULL)),
        ('fct_web_events', 'unique', 'event_id',
            (SELECT count(*) FROM (SELECT 1 FROM fct_web_events GROUP BY event_id HAVING count(event_id) > 1))),
        ('fct_web_events', 'not_null', 'event_id', (SELECT count(*) FROM fct_web_events WHERE event_id IS NULL)),
        ('fct_order_items', 'relationships', 'customer_key',
            (SELECT count(customer_key) FROM fct_order_items ANTI JOIN dim_customers USING (customer_key))),
        ('fct_order_items', 'relationships', 'product_key',
            (SELECT count(product_key) FROM fct_order_items ANTI JOIN dim_products USING (product_key))),
        ('fct_order_items', 'relationships', 'order_date_key',
            (SELECT count(order_date_key) FROM fct_order_items ANTI JOIN calendar_keys ON order_date_key = date_key)),
        ('fct_orders', 'relationships', 'customer_key',
            (SELECT count(customer_key) FROM fct_orders ANTI JOIN dim_customers USING (customer_key))),
        ('fct_orders', 'relationships', 'order_date_key',
            (SELECT count(order_date_key) FROM fct_orders ANTI JOIN calendar_keys ON order_date_key = date_key)),
        ('fct_marketing_spend', 'relationships', 'channel_key',
            (SELECT count(channel_key) FROM fct_marketing_spend ANTI JOIN dim_channels USING (channel_key))),
        ('fct_marketing_spend', 'relationships', 'spend_date_key',
            (SELECT count(spend_date_key) FROM fct_marketing_spend
                ANTI JOIN calendar_keys ON spend_date_key = date_key)),
        ('fct_web_events', 'relationships', 'customer_key',
            (SELECT count(customer_key) FROM fct_web_events ANTI JOIN dim_customers USING (customer_key))),
        ('fct_order_items', 'not_null', 'gross_amount_usd',
            (SELECT count(*) FROM fct_order_items WHERE gross_amount_usd IS NULL)),
        ('fct_order_items', 'accepted_values', 'order_status',
            (SELECT count(DISTINCT order_status) FROM fct_order_items
             WHERE order_status NOT IN ('placed', 'shipped', 'delivered', 'cancelled', 'returned'))),
        ('fct_order_items', 'expression', 'gross_amount_usd',
            (SELECT count(*) FROM fct_order_items WHERE gross_amount_usd < 0)),
        ('fct_order_items', 'expression', 'quantity', (SELECT count(*) FROM fct_order_items WHERE quantity <= 0)),
        ('fct_orders', 'reconcile', 'gross_amount_usd',
            (SELECT count(*) FROM fct_orders o WHERE 0.01 < abs(
                o.gross_amount_usd - (SELECT sum(gross_amount_usd) FROM fct_order_items WHERE order_id = o.order_id)
            )))
) counted(model, check_name, column_name, failures)
