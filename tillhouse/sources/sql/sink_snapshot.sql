SELECT 'order_items' AS table_name, count(*) AS row_count, 6 AS column_count, 0::BIGINT AS null_cells
FROM shop_order_items
