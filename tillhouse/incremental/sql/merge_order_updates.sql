SELECT
    o.order_id, o.customer_id, o.order_date AS ordered_at, o.order_date::DATE AS order_date,
    lower(o.status) AS order_status, upper(o.currency) AS currency_code, o.update_id AS last_update_id
FROM (SELECT * FROM shop_orders UNION ALL BY NAME SELECT * FROM order_updates) o
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_id DESC NULLS LAST) = 1 AND is_deleted IS NOT TRUE
