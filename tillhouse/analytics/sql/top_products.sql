SELECT
    date_trunc('month', order_date)::DATE AS order_month, country_code,
    (row_number() OVER (
        PARTITION BY order_month, country_code ORDER BY sum(l.gross_amount_usd) DESC, product_id
    ))::INT AS sales_rank,
    product_id, sum(l.gross_amount_usd)::DECIMAL(20, 2) AS gross_amount_usd,
    sum(quantity)::BIGINT AS total_quantity, count(DISTINCT order_id) AS order_count
FROM order_lines l
LEFT JOIN stg_customers USING (customer_id)
GROUP BY order_month, country_code, product_id
QUALIFY sales_rank <= 10
