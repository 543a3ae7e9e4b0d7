"""Explicit schemas for the input tables. Schema inference is never used."""

LOADED_AT = "_loaded_at"

_CUSTOMERS_SCHEMA = {
    "customer_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "country": "string",
    "created_at": "timestamp_ntz",
}
_PRODUCTS_SCHEMA = {
    "product_id": "bigint",
    "product_name": "string",
    "category": "string",
    "price_usd": "decimal(10,2)",
    "created_at": "timestamp_ntz",
}
_ORDERS_SCHEMA = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "order_date": "timestamp_ntz",
    "status": "string",
    "currency": "string",
}
_ORDER_ITEMS_SCHEMA = {
    "order_item_id": "bigint",
    "order_id": "bigint",
    "product_id": "bigint",
    "quantity": "bigint",
    "unit_price_usd": "decimal(10,2)",
}

# Ingested tables. Each has a load timestamp in addition to these columns.
LOADED_TABLES = {
    "shop_customers": _CUSTOMERS_SCHEMA,
    "shop_products": _PRODUCTS_SCHEMA,
    "shop_orders": _ORDERS_SCHEMA,
    "shop_order_items": _ORDER_ITEMS_SCHEMA,
    "web_events": {
        "event_id": "bigint",
        "session_id": "string",
        "customer_id": "bigint",
        "event_type": "string",
        "page_url": "string",
        "event_timestamp": "string",
    },
    "marketing_spend": {
        "spend_date": "string",
        "channel": "string",
        "campaign": "string",
        "spend_usd": "decimal(12,2)",
        "impressions": "bigint",
        "clicks": "bigint",
    },
    "fx_rates": {
        "rate_date": "string",
        "base_currency": "string",
        "currency": "string",
        "rate_to_usd": "double",
    },
    "customer_versions": _CUSTOMERS_SCHEMA,
    "order_updates": {"update_id": "bigint", **_ORDERS_SCHEMA, "is_deleted": "boolean"},
    "order_item_updates": {
        "update_id": "bigint",
        **_ORDER_ITEMS_SCHEMA,
        "is_deleted": "boolean",
    },
}

# CSV export lines and exchange rate API responses awaiting ingestion.
INBOX_TABLES = {
    "csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "fx_payloads": {
        "payload_id": "bigint",
        "pull_date": "date",
        "priority": "int",
        "body": "string",
    },
}

# The shop database's tables in dependency order, parents before children.
SHOP_TABLES = ("shop_customers", "shop_products", "shop_orders", "shop_order_items")

# The shop database's foreign keys: child table -> column -> parent table, whose primary key has the same name.
SHOP_FOREIGN_KEYS = {
    "shop_orders": {"customer_id": "shop_customers"},
    "shop_order_items": {"order_id": "shop_orders", "product_id": "shop_products"},
}

# Snapshot tables mapped to their change data capture (CDC) feeds.
CHANGE_FEEDS = {
    "shop_orders": "order_updates",
    "shop_order_items": "order_item_updates",
}

# The warehouse's raw input tables mapped to their source systems.
RAW_TABLES = {
    **dict.fromkeys(SHOP_TABLES, "postgres"),
    "web_events": "s3",
    "marketing_spend": "s3",
    "fx_rates": "api",
}


def columns(table: str) -> dict[str, str]:
    """Return all columns of an input table, mapped to their data types."""
    return INBOX_TABLES.get(table) or {
        **LOADED_TABLES[table],
        LOADED_AT: "timestamp_ntz",
    }


def get_ddl(table: str) -> str:
    """Return an input table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in columns(table).items()
    )


def get_id_column(table: str) -> str:
    """Return a loaded table's ID column, which by convention is its first column."""
    return next(iter(LOADED_TABLES[table]))


def get_short_name(table: str) -> str:
    """Return the table name without the `shop_` prefix, as used in the shop database and the raw layer."""
    return table.removeprefix("shop_")
