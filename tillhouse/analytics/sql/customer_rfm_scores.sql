SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary_usd) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT
        customer_id, ((SELECT max(order_date) FROM stg_orders) - max(order_date))::INT AS recency_days,
        count(*) AS frequency, sum(gross_amount_usd)::DECIMAL(20, 2) AS monetary_usd
    FROM order_totals
    GROUP BY customer_id
)
