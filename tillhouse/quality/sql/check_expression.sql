SELECT 'gross_amount_usd >= 0' AS rule, order_item_id, order_id, quantity, gross_amount_usd
FROM fct_order_items
WHERE gross_amount_usd < 0
UNION ALL
SELECT 'quantity > 0', order_item_id, order_id, quantity, gross_amount_usd
FROM fct_order_items
WHERE quantity <= 0
