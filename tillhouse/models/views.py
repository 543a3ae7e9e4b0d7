"""Spark SQL definitions of the staging and intermediate models over the raw tables.

Persistent views are stored as SQL text, which cannot be generated from a DataFrame. Each query returns exactly the
same rows as the DataFrame model of the same name.
"""

from tillhouse.defaults import BASE_CURRENCY
from tillhouse.functions.dates import DATE_REGEX, TIMESTAMP_REGEX
from tillhouse.functions.numbers import MONEY_TYPE, RATE_TYPE
from tillhouse.functions.text import WORD_SEPARATOR_PATTERN
from tillhouse.operators.timeseries import Calendar


def build_view_definitions(
    raw: str, staging: str, intermediate: str, calendar: Calendar
) -> dict[str, str]:
    """Return SQL queries keyed by view name, given the raw, staging and intermediate schema names."""
    # Use a subquery instead of a CTE: Spark assigns new CTE IDs in each query, causing cache misses on cached views.
    rates_subquery = f"(SELECT rate_date, quote_currency AS currency, rate_to_usd FROM {staging}.stg_fx_rates)"
    return {
        "stg_customers": f"""
            SELECT customer_id, {_title_case_sql("first_name")} AS first_name, {_title_case_sql("last_name")} AS last_name,
                lower(email) AS email, upper(country) AS country_code, created_at::timestamp_ntz AS created_at
            FROM {raw}.customers""",
        "stg_products": f"""
            SELECT product_id, product_name, category, price_usd AS list_price_usd,
                created_at::timestamp_ntz AS created_at
            FROM {raw}.products""",
        "stg_orders": f"""
            SELECT order_id, customer_id, order_date::timestamp_ntz AS ordered_at, order_date::date AS order_date,
                lower(status) AS order_status, upper(currency) AS currency_code
            FROM {raw}.orders""",
        "stg_order_items": f"""
            SELECT order_item_id, order_id, product_id, quantity, unit_price_usd FROM {raw}.order_items""",
        "stg_web_events": f"""
            SELECT event_id, session_id, customer_id, lower(event_type) AS event_type, page_url,
                {_safe_cast_sql("event_timestamp", TIMESTAMP_REGEX, "timestamp_ntz")} AS event_at
            FROM {raw}.web_events""",
        "stg_marketing_spend": f"""
            SELECT {_safe_cast_sql("spend_date", DATE_REGEX, "date")} AS spend_date, lower(channel) AS channel, campaign,
                spend_usd, impressions, clicks
            FROM {raw}.marketing_spend""",
        "stg_fx_rates": f"""
            SELECT {_safe_cast_sql("rate_date", DATE_REGEX, "date")} AS rate_date, upper(base_currency) AS base_currency,
                upper(currency) AS quote_currency, rate_to_usd
            FROM {raw}.fx_rates""",
        "int_fx_daily_rates": f"""
            SELECT rate_date, currency,
                if(currency = '{BASE_CURRENCY}', 1D, last(rate_to_usd, true) OVER so_far) AS rate_to_usd
            FROM (
                SELECT explode(sequence(DATE '{calendar.start}', DATE '{calendar.end}')) AS rate_date, currency
                FROM (SELECT currency FROM {rates_subquery} UNION SELECT '{BASE_CURRENCY}')
            ) AS grid
            LEFT JOIN {rates_subquery} AS quotes USING (rate_date, currency)
            WINDOW so_far AS (
                PARTITION BY currency ORDER BY rate_date, rate_to_usd NULLS LAST ROWS UNBOUNDED PRECEDING
            )""",
        "int_order_items_enriched": f"""
            SELECT order_item_id, order_id, product_id,
                customer_id, order_date, ordered_at, order_status, currency_code,
                quantity, unit_price_usd, (quantity * unit_price_usd)::{MONEY_TYPE} AS gross_amount_usd,
                coalesce(rate_to_usd, 1D) AS fx_rate,
                (gross_amount_usd * fx_rate::{RATE_TYPE})::{MONEY_TYPE} AS gross_amount_local
            FROM {staging}.stg_order_items JOIN {staging}.stg_orders USING (order_id)
            LEFT JOIN {intermediate}.int_fx_daily_rates ON rate_date = order_date AND currency = currency_code""",
    }


def _title_case_sql(column: str) -> str:
    words = f"split({column}, r'(?<={WORD_SEPARATOR_PATTERN})')"
    return f"array_join(transform({words}, word -> upper(left(word, 1)) || lower(substr(word, 2))), '')"


def _safe_cast_sql(column: str, pattern: str, data_type: str) -> str:
    return f"if({column} RLIKE r'{pattern}', try_cast({column} AS {data_type}), NULL)"
