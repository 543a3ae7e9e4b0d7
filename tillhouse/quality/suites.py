"""Check suites: 61 checks on the warehouse models, plus source constraint checks on the shop extracts."""

from tillhouse import schemas
from tillhouse.defaults import ORDER_STATUSES
from tillhouse.quality.checks import (
    AcceptedValues,
    Check,
    Expression,
    NotNull,
    Reconcile,
    Relationship,
    Unique,
)


def _build_key_checks(model: str, *columns: str) -> list[Check]:
    """Build unique and not-null checks for each column individually, not as a composite key."""
    return [
        check_class(model, column)
        for column in columns
        for check_class in (Unique, NotNull)
    ]


STAGING_CHECKS = (
    *_build_key_checks("stg_customers", "customer_id"),
    NotNull("stg_customers", "email"),
    *_build_key_checks("stg_products", "product_id"),
    NotNull("stg_products", "list_price_usd"),
    *_build_key_checks("stg_orders", "order_id"),
    NotNull("stg_orders", "customer_id"),
    Relationship("stg_orders", "customer_id", "stg_customers", "customer_id"),
    AcceptedValues("stg_orders", "order_status", ORDER_STATUSES),
    *_build_key_checks("stg_order_items", "order_item_id"),
    NotNull("stg_order_items", "order_id"),
    Relationship("stg_order_items", "order_id", "stg_orders", "order_id"),
    Relationship("stg_order_items", "product_id", "stg_products", "product_id"),
    *_build_key_checks("stg_web_events", "event_id"),
    NotNull("stg_marketing_spend", "channel"),
    NotNull("stg_fx_rates", "rate_to_usd"),
    NotNull("int_fx_daily_rates", "rate_to_usd"),
    *_build_key_checks("int_order_items_enriched", "order_item_id"),
    NotNull("int_order_items_enriched", "gross_amount_usd"),
)

MART_CHECKS = (
    *_build_key_checks("dim_customers", "customer_key", "customer_id"),
    *_build_key_checks("dim_products", "product_key", "product_id"),
    *_build_key_checks("dim_dates", "date_key", "date_day"),
    *_build_key_checks("dim_channels", "channel_key", "channel_name"),
    *_build_key_checks("fct_order_items", "order_item_key"),
    Relationship("fct_order_items", "customer_key", "dim_customers", "customer_key"),
    Relationship("fct_order_items", "product_key", "dim_products", "product_key"),
    Relationship("fct_order_items", "order_date_key", "dim_dates", "date_key"),
    AcceptedValues("fct_order_items", "order_status", ORDER_STATUSES),
    NotNull("fct_order_items", "gross_amount_usd"),
    Expression("fct_order_items", "gross_amount_usd", "gross_amount_usd >= 0"),
    Expression("fct_order_items", "quantity", "quantity > 0"),
    *_build_key_checks("fct_orders", "order_key"),
    Relationship("fct_orders", "customer_key", "dim_customers", "customer_key"),
    Relationship("fct_orders", "order_date_key", "dim_dates", "date_key"),
    Reconcile(
        "fct_orders", "gross_amount_usd", details="fct_order_items", key="order_id"
    ),
    *_build_key_checks("fct_marketing_spend", "marketing_spend_key"),
    Relationship("fct_marketing_spend", "channel_key", "dim_channels", "channel_key"),
    Relationship("fct_marketing_spend", "spend_date_key", "dim_dates", "date_key"),
    *_build_key_checks("fct_web_events", "event_id"),
    Relationship("fct_web_events", "customer_key", "dim_customers", "customer_key"),
)

WAREHOUSE_CHECKS = STAGING_CHECKS + MART_CHECKS

# Parquet enforces none of the database's constraints, and the four tables are not extracted from a consistent snapshot.
SHOP_CONSTRAINTS = (
    *(
        NotNull(table, column)
        for table in schemas.SHOP_TABLES
        for column in schemas.LOADED_TABLES[table]
    ),
    *(Unique(table, schemas.get_id_column(table)) for table in schemas.SHOP_TABLES),
    Unique("shop_customers", "email"),
    *(
        Relationship(table, column, parent, column)
        for table, foreign_keys in schemas.SHOP_FOREIGN_KEYS.items()
        for column, parent in foreign_keys.items()
    ),
)
