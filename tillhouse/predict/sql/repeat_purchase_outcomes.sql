-- What each buyer known at the cutoff did in the 90 days from it.
SELECT
    customer_id,
    bool_or(order_date BETWEEN '2025-10-01' AND '2025-12-29') AS ordered_again,
    sum(if(order_date BETWEEN '2025-10-01' AND '2025-12-29', gross_amount_usd, 0)) AS actual_usd
FROM order_totals
GROUP BY customer_id
HAVING min(order_date) < '2025-10-01'
