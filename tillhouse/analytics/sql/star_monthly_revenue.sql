SELECT
    year(date_day)::INT AS year, month(date_day)::INT AS month, category, currency_code,
    count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity,
    sum(gross_amount_usd)::DECIMAL(20, 2) AS gross_amount_usd,
    sum(gross_amount_local)::DECIMAL(20, 2) AS gross_amount_local
FROM int_order_items_enriched
LEFT JOIN shop_products USING (product_id)
LEFT JOIN calendar_days ON date_day = order_date
GROUP BY ALL
