WITH opening AS (
    SELECT currency AS currency_code, first(rate_to_usd ORDER BY rate_date, rate_to_usd DESC) AS rate
    FROM int_fx_daily_rates
    WHERE rate_to_usd IS NOT NULL
    GROUP BY ALL
)
SELECT *, (actual_local - constant_local)::DECIMAL(20, 2) AS fx_effect_local
FROM (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month, currency_code,
        sum(l.gross_amount_usd)::DECIMAL(20, 2) AS gross_amount_usd,
        sum(l.gross_amount_local)::DECIMAL(20, 2) AS actual_local,
        sum(round(l.gross_amount_usd * ifnull(rate, 1)::DECIMAL(17, 8), 2))::DECIMAL(20, 2) AS constant_local
    FROM int_order_items_enriched l
    LEFT JOIN opening USING (currency_code)
    GROUP BY ALL
)
