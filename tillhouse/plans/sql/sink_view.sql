SELECT model, layer, 'view' AS "materialized", row_count, amount_usd::DECIMAL(20, 2) AS amount_usd
FROM (
    SELECT 'stg_customers', 'staging', count(*), NULL FROM stg_customers
    UNION ALL SELECT 'stg_products', 'staging', count(*), NULL FROM stg_products
    UNION ALL SELECT 'stg_orders', 'staging', count(*), NULL FROM stg_orders
    UNION ALL SELECT 'stg_order_items', 'staging', count(*), NULL FROM stg_order_items
    UNION ALL SELECT 'stg_web_events', 'staging', count(*), NULL FROM stg_web_events
    UNION ALL SELECT 'stg_marketing_spend', 'staging', count(*), sum(spend_usd) FROM stg_marketing_spend
    UNION ALL SELECT 'stg_fx_rates', 'staging', count(*), NULL FROM stg_fx_rates
    UNION ALL SELECT 'int_fx_daily_rates', 'intermediate', count(*), NULL FROM int_fx_daily_rates
    UNION ALL
    SELECT 'int_order_items_enriched', 'intermediate', count(*), sum(gross_amount_usd) FROM int_order_items_enriched
) published(model, layer, row_count, amount_usd)
