SELECT order_date, order_status, count(*) AS order_count, count(last_update_id) AS updated_count
FROM merge_order_updates
GROUP BY ALL
