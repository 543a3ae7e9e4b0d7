WITH RECURSIVE built_from(model, source) AS (
    VALUES
        ('int_fx_daily_rates', 'stg_fx_rates'),
        ('int_order_items_enriched', 'stg_orders'),
        ('int_order_items_enriched', 'stg_order_items'),
        ('int_order_items_enriched', 'int_fx_daily_rates'),
        ('fct_order_items', 'int_order_items_enriched'),
        ('fct_orders', 'int_order_items_enriched'),
        ('dim_customers', 'stg_customers'),
        ('dim_products', 'stg_products'),
        ('dim_channels', 'stg_marketing_spend'),
        ('fct_marketing_spend', 'stg_marketing_spend'),
        ('fct_web_events', 'stg_web_events')
),
skipped(model) AS (
    SELECT model FROM built_from WHERE source IN (SELECT model FROM quality_report WHERE failures > 0)
    UNION
    SELECT b.model FROM built_from b JOIN skipped s ON s.model = b.source
),
checks AS (
    SELECT
        *,
        MAP {'customer_key': 'dim_customers', 'product_key': 'dim_products'}[column_name] AS parent,
        model IN (FROM skipped) AS is_skipped,
        model NOT IN (FROM skipped) AND (check_name = 'relationships' AND parent IN (FROM skipped)) IS NOT TRUE AS ran
    FROM quality_report
)
SELECT
    model,
    CASE
        WHEN bool_or(is_skipped) THEN 'skipped'
        WHEN bool_or(ran AND failures > 0) THEN 'failed'
        ELSE 'passed'
    END AS status,
    (count(*) FILTER (ran))::INT AS checks_run,
    (count(*) FILTER (ran AND failures > 0))::INT AS checks_failed
FROM checks
GROUP BY model
