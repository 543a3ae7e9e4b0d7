SELECT
    grouping(country_code, category, order_status)::INT AS grouping_level, country_code, category, order_status,
    sum(gross_amount_usd)::DECIMAL(20, 2) AS gross_amount_usd,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM order_lines
LEFT JOIN stg_customers USING (customer_id)
LEFT JOIN shop_products USING (product_id)
GROUP BY CUBE (country_code, category, order_status)
HAVING count(*) > 0
