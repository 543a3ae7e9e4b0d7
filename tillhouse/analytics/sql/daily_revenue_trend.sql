WITH days AS (
    SELECT g.date_day, g.category, coalesce(sum(s.gross_amount_usd), 0)::DECIMAL(20, 2) AS gross_amount_usd
    FROM (SELECT DISTINCT unnest((SELECT list(date_day) FROM calendar_days)) AS date_day, category FROM shop_products) g
    LEFT JOIN (SELECT * FROM order_lines JOIN shop_products USING (product_id)) s
        ON s.order_date = g.date_day AND s.category = g.category
    GROUP BY ALL
)
SELECT
    d.*,
    (sum(e.gross_amount_usd) FILTER (d.date_day - e.date_day < 7))::DECIMAL(20, 2) AS trailing_7d_usd,
    (sum(e.gross_amount_usd) FILTER (e.date_day >= date_trunc('month', d.date_day)))::DECIMAL(20, 2)
        AS month_to_date_usd,
    (sum(d.gross_amount_usd - e.gross_amount_usd) FILTER (d.date_day - e.date_day = 7))::DECIMAL(20, 2)
        AS week_change_usd
FROM days d
JOIN days e ON e.category = d.category AND e.date_day <= d.date_day
GROUP BY ALL
