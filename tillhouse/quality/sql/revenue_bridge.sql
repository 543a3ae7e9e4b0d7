SELECT order_date, sum(COLUMNS('_usd$'))::DECIMAL(20, 2)
FROM (
    SELECT
        order_date,
        amount AS source_usd,
        if(copies = 0, amount, 0) AS dropped_usd,
        amount * greatest(copies - 1, 0) AS repeated_usd,
        amount * copies AS fact_usd,
        if(NOT has_date, fact_usd, 0) AS no_date_usd,
        if(has_date AND NOT has_customer, fact_usd, 0) AS no_customer_usd,
        if(has_date AND has_customer AND NOT has_product, fact_usd, 0) AS no_product_usd,
        if(has_date AND has_customer AND has_product, fact_usd, 0) AS reportable_usd
    FROM (
        SELECT
            o.order_date,
            (i.quantity * i.unit_price_usd)::DECIMAL(20, 2) AS amount,
            (SELECT count(*)::INT FROM fct_order_items f WHERE f.order_item_id = i.order_item_id) AS copies,
            o.order_date IN (FROM calendar_days) AS has_date,
            o.customer_id IN (SELECT customer_id FROM shop_customers) AS has_customer,
            i.product_id IN (SELECT product_id FROM shop_products) AS has_product
        FROM stg_order_items i
        LEFT JOIN stg_orders o USING (order_id)
    )
)
GROUP BY order_date
