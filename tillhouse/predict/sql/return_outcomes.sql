SELECT order_id, order_status = 'returned' AS was_returned
FROM stg_orders
WHERE order_status IN ('delivered', 'returned') AND order_date >= '2025-10-01'
