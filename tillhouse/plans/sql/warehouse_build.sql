SELECT * FROM sink_view
UNION ALL
SELECT model, 'marts', 'table', row_count, amount_usd::DECIMAL(20, 2)
FROM (
    SELECT 'dim_customers', count(*), NULL FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*), NULL FROM dim_products
    UNION ALL SELECT 'dim_dates', count(*), NULL FROM calendar_days
    UNION ALL SELECT 'dim_channels', count(*), NULL FROM dim_channels
    UNION ALL SELECT 'fct_order_items', count(*), sum(gross_amount_usd) FROM fct_order_items
    UNION ALL SELECT 'fct_orders', count(*), sum(gross_amount_usd) FROM fct_orders
    UNION ALL SELECT 'fct_marketing_spend', count(*), sum(spend_usd) FROM fct_marketing_spend
    UNION ALL SELECT 'fct_web_events', count(*), NULL FROM fct_web_events
) published(model, row_count, amount_usd)
