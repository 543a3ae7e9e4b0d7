SELECT
    order_date_key // 100 AS order_month, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS total_quantity, sum(gross_amount_usd)::DECIMAL(20, 2) AS gross_amount_usd
FROM fct_order_items
GROUP BY ALL
