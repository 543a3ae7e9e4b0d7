SELECT
    g.customer_id, g.month_start,
    count(o.order_id) FILTER (o.order_date >= g.month_start) AS order_count,
    coalesce(sum(o.gross_amount_usd) FILTER (o.order_date >= g.month_start), 0)::DECIMAL(20, 2) AS gross_amount_usd,
    coalesce(sum(o.gross_amount_usd), 0)::DECIMAL(20, 2) AS lifetime_usd,
    max(o.ordered_at) AS last_order_at,
    last(o.currency_code ORDER BY o.ordered_at, o.order_id) AS last_currency_code
FROM (
    SELECT customer_id,
        unnest(generate_series(DATE '2024-12-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM shop_customers
) g
LEFT JOIN order_totals o ON o.customer_id = g.customer_id AND o.order_date <= last_day(g.month_start)
GROUP BY ALL
