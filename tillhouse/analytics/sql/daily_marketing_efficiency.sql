SELECT
    *,
    if(
        new_buyers > 0, sign(spend_usd) * (((abs(spend_usd) * 200)::HUGEINT + new_buyers) // (2 * new_buyers)) * 0.01, 0
    )::DECIMAL(20, 2) AS cost_per_new_buyer
FROM (
    SELECT
        date_day,
        (SELECT coalesce(sum(s.spend_usd), 0) FROM stg_marketing_spend s WHERE spend_date = date_day)::DECIMAL(20, 2)
            AS spend_usd,
        (SELECT coalesce(sum(clicks), 0) FROM stg_marketing_spend WHERE spend_date = date_day)::BIGINT AS ad_clicks,
        (SELECT count(DISTINCT session_id) FROM stg_web_events WHERE event_at::DATE = date_day) AS session_count,
        (SELECT count(*) FROM stg_orders WHERE order_date = date_day) AS order_count,
        (SELECT coalesce(sum(l.gross_amount_usd), 0) FROM order_lines l WHERE order_date = date_day)::DECIMAL(20, 2)
            AS gross_amount_usd,
        (SELECT count(*) FROM (SELECT min(order_date) AS d FROM stg_orders GROUP BY customer_id) WHERE d = date_day)
            AS new_buyers
    FROM calendar_days
)
