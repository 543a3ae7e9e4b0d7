SELECT
    md5(l.order_id::VARCHAR) AS order_key, l.order_id, l.customer_key, l.order_date_key, l.order_status,
    l.currency_code,
    count(*) AS num_line_items, sum(l.quantity)::BIGINT AS total_quantity,
    sum(l.gross_amount_usd)::DECIMAL(20, 2) AS gross_amount_usd,
    sum(l.gross_amount_local)::DECIMAL(20, 2) AS gross_amount_local
FROM fct_order_items l
GROUP BY ALL
