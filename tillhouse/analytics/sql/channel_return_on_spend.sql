SELECT
    *,
    if(
        ad_clicks > 0, sign(spend_usd) * (((abs(spend_usd) * 200)::HUGEINT + ad_clicks) // (2 * ad_clicks)) * 0.01, 0
    )::DECIMAL(20, 2) AS cost_per_click,
    if(spend_usd > 0, gross_amount_usd / spend_usd, NULL) AS return_on_spend
FROM (
    SELECT
        date_trunc('month', day)::DATE AS month_start, channel,
        coalesce(sum(spent), 0)::DECIMAL(20, 2) AS spend_usd, coalesce(sum(clicks), 0)::BIGINT AS ad_clicks,
        count(order_id) AS order_count, coalesce(sum(earned), 0)::DECIMAL(20, 2) AS gross_amount_usd
    FROM (
        SELECT spend_date AS day, channel, spend_usd AS spent, clicks FROM stg_marketing_spend
        UNION ALL BY NAME
        SELECT order_date AS day, channel, order_id, gross_amount_usd AS earned
        FROM last_touch_attribution
        JOIN stg_orders USING (order_id)
    )
    WHERE day IS NOT NULL AND channel IS NOT NULL
    GROUP BY ALL
)
