SELECT
    cohort_month, datediff('month', cohort_month, order_date)::INT AS month_offset, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    sum(gross_amount_usd)::DECIMAL(20, 2) AS gross_amount_usd
FROM order_totals
JOIN (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM stg_orders GROUP BY ALL)
) USING (customer_id)
GROUP BY cohort_month, month_offset, cohort_size
