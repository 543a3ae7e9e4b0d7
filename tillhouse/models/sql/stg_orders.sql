SELECT
    o.order_id, o.customer_id, o.order_date AS ordered_at, o.order_date::DATE AS order_date,
    lower(o.status) AS order_status, upper(o.currency) AS currency_code
FROM shop_orders o
