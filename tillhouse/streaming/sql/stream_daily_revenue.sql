SELECT
    order_date, currency_code, count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity,
    sum(gross_amount_usd)::DECIMAL(20, 2) AS gross_amount_usd,
    sum(gross_amount_local)::DECIMAL(20, 2) AS gross_amount_local
FROM int_order_items_enriched
GROUP BY ALL
