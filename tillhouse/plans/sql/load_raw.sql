WITH rates AS (
    SELECT * FROM source_fx_fallback WHERE pull_date = (SELECT max(pull_date) FROM fx_payloads)
)
SELECT 'customers' AS table_name, count(*) AS row_count, 7 AS column_count, 0 AS null_cells FROM shop_customers
UNION ALL SELECT 'products', count(*), 6, 0 FROM shop_products
UNION ALL SELECT 'orders', count(*), 6, 0 FROM shop_orders
UNION ALL SELECT 'order_items', count(*), 6, 0 FROM shop_order_items
UNION ALL SELECT 'fx_rates', count(*), 5, count(*) - count(rate_to_usd) FROM rates
UNION ALL
SELECT
    'web_events', count(*), 7,
    6 * count(*) - count(event_id) - count(session_id) - count(customer_id)
    - count(event_type) - count(page_url) - count(event_timestamp)
FROM source_csv
WHERE reject_reason IS NULL
UNION ALL
SELECT
    'marketing_spend', count(*), 7,
    6 * count(*) - count(spend_date) - count(channel) - count(campaign)
    - count(spend_usd) - count(impressions) - count(clicks)
FROM source_csv_spend
WHERE reject_reason IS NULL
