SELECT
    md5(l.order_item_id::VARCHAR) AS order_item_key, l.order_item_id, l.order_id,
    md5(l.customer_id::VARCHAR) AS customer_key, md5(l.product_id::VARCHAR) AS product_key,
    strftime(l.order_date, '%Y%m%d')::INT AS order_date_key,
    l.* EXCLUDE (order_item_id, order_id, product_id, customer_id, order_date, ordered_at)
FROM int_order_items_enriched l
