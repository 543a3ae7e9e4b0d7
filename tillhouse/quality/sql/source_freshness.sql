SELECT
    *,
    datesub('second', max_loaded_at, TIMESTAMP '2026-01-06 02:00:00') AS age_seconds,
    CASE WHEN age_seconds <= 86400 THEN 'pass' WHEN age_seconds <= 172800 THEN 'warn' ELSE 'error' END AS status
FROM (
    VALUES
        ('shop_customers', 'postgres', (SELECT max(_loaded_at) FROM shop_customers)),
        ('shop_products', 'postgres', (SELECT max(_loaded_at) FROM shop_products)),
        ('shop_orders', 'postgres', (SELECT max(_loaded_at) FROM shop_orders)),
        ('shop_order_items', 'postgres', (SELECT max(_loaded_at) FROM shop_order_items)),
        ('web_events', 's3', (SELECT max(_loaded_at) FROM web_events)),
        ('marketing_spend', 's3', (SELECT max(_loaded_at) FROM marketing_spend)),
        ('fx_rates', 'api', (SELECT max(_loaded_at) FROM fx_rates))
) loads(table_name, source_name, max_loaded_at)
