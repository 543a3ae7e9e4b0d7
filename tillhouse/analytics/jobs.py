"""Analytics jobs that build reports from the tables in a data directory."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import (
    customers,
    journeys,
    marketing,
    products,
    revenue,
    sessions,
    traffic,
)
from tillhouse.defaults import CALENDAR
from tillhouse.functions.dates import date_key
from tillhouse.models.warehouse import Warehouse, inputs
from tillhouse.operators.timeseries import Calendar
from tillhouse.session import job
from tillhouse.storage.catalog import MARTS, Catalog
from tillhouse.storage.workspace import new_scratch_path

_SALES_TABLES = ("stg_orders", "stg_order_items")


@job
def star_monthly_revenue(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Aggregate revenue from the star schema by month, product category and currency."""
    warehouse = Warehouse.open(spark, data_dir, calendar)
    if not warehouse.is_stored("fct_order_items"):
        # The fact is built only for this aggregation, so join on natural keys to avoid hashing surrogate keys per row.
        join_keys = {
            "product_key": F.col("product_id"),
            "order_date_key": date_key(F.col("order_date")),
        }
        warehouse["fct_order_items"] = warehouse[
            "int_order_items_enriched"
        ].withColumns(join_keys)
        warehouse["dim_products"] = warehouse["dim_products"].withColumn(
            "product_key", F.col("product_id")
        )
    return revenue.aggregate_monthly_revenue(
        *warehouse.tables("fct_order_items", "dim_dates", "dim_products")
    )


@job
def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and exact order and buyer counts by country, category and status, with all subtotals."""
    return revenue.build_revenue_cube(
        *inputs(spark, data_dir, *_SALES_TABLES, "stg_customers", "stg_products")
    )


@job
def daily_revenue_trend(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build a gap-filled daily revenue series per category, with rolling weekly and month-to-date metrics."""
    return revenue.compute_daily_trend(
        *inputs(spark, data_dir, *_SALES_TABLES, "stg_products"), calendar
    )


@job
def constant_currency_revenue(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute how exchange rate changes since the calendar start affect monthly local-currency revenue."""
    tables = inputs(
        spark,
        data_dir,
        "int_order_items_enriched",
        "int_fx_daily_rates",
        calendar=calendar,
    )
    return revenue.compute_constant_currency_revenue(*tables)


@job
def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and currency without sorting the orders."""
    return revenue.estimate_order_value_quantiles(
        *inputs(spark, data_dir, *_SALES_TABLES)
    )


@job
def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue for each month and customer country."""
    return products.rank_top_products(
        *inputs(spark, data_dir, *_SALES_TABLES, "stg_customers"), k
    )


@job
def product_daily_prices(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return each product's daily price, forward-filled from its last sale, for inventory valuation."""
    return products.forward_fill_daily_prices(
        *inputs(spark, data_dir, *_SALES_TABLES), calendar
    )


@job
def basket_pairs(spark: SparkSession, data_dir: str, min_orders: int = 3) -> DataFrame:
    """Find product pairs that are bought together, with confidence and lift, for cross-selling."""
    return products.find_frequent_pairs(
        *inputs(spark, data_dir, "stg_order_items"), min_orders
    )


@job
def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 5,
    min_share: Fraction = Fraction(1, 500),
) -> DataFrame:
    """Find frequent itemsets in orders as candidates for product bundles."""
    return products.find_frequent_itemsets(
        *inputs(spark, data_dir, "stg_order_items"), min_orders, min_share
    )


@job
def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return products.compute_copurchase_pagerank(
        *inputs(spark, data_dir, "stg_order_items")
    )


@job
def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchases and web activity in one row per customer."""
    return customers.summary(
        *inputs(
            spark,
            data_dir,
            "stg_customers",
            *_SALES_TABLES,
            "stg_products",
            "stg_web_events"
        )
    )


@job
def customer_monthly_snapshot(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build monthly snapshots of each customer's orders, lifetime revenue and last order, including inactive months."""
    return customers.build_monthly_snapshot(
        *inputs(spark, data_dir, "stg_customers", *_SALES_TABLES), calendar
    )


@job
def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 by recency, frequency and monetary (RFM) quintile."""
    return customers.compute_rfm_scores(*inputs(spark, data_dir, *_SALES_TABLES))


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each month's cohort of new buyers."""
    return customers.compute_cohort_retention(*inputs(spark, data_dir, *_SALES_TABLES))


@job
def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that likely belong to one person or household, based on shared emails and sessions."""
    return customers.resolve_identities(
        *inputs(spark, data_dir, "stg_customers", "stg_web_events")
    )


@job
def star_web_traffic(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Count events and sessions from the star schema by month, audience, country and event type."""
    warehouse = Warehouse.open(spark, data_dir, calendar)
    if not warehouse.is_stored("fct_web_events"):
        join_keys = {
            "customer_key": F.col("customer_id"),
            "event_date_key": date_key(F.col("event_at")),
        }
        warehouse["fct_web_events"] = (
            warehouse["stg_web_events"].withColumns(join_keys).drop("customer_id")
        )
        warehouse["dim_customers"] = warehouse["dim_customers"].withColumn(
            "customer_key", F.col("customer_id")
        )
    return traffic.aggregate_monthly_traffic(
        *warehouse.tables("fct_web_events", "dim_dates", "dim_customers")
    )


@job
def product_view_conversion(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Measure how many customers who viewed a product ordered it within `days` days."""
    tables = inputs(spark, data_dir, "stg_web_events", "stg_products", *_SALES_TABLES)
    return traffic.compute_view_conversion(*tables, timedelta(days=days))


@job
def pre_order_activity(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Count the customer's web events in the `days` days before each order."""
    return traffic.count_events_before_orders(
        *inputs(spark, data_dir, "stg_orders", "stg_web_events"), timedelta(days=days)
    )


@job
def approx_active_audience(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Estimate daily and 28-day active sessions and customers from daily sketches, which are stored for reuse."""
    catalog = Catalog(spark, output_dir or new_scratch_path(spark, "audience"))
    sketches = traffic.build_audience_sketches(
        *inputs(spark, data_dir, "stg_web_events")
    )
    return traffic.estimate_active_audience(
        catalog.publish_table(sketches, "daily_audience_sketches", MARTS), calendar
    )


@job
def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per web session with its timing, size, landing page, customer and checkout flag."""
    return sessions.summary(*inputs(spark, data_dir, "stg_web_events"))


@job
def visit_sessionization(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize events into visits by inactivity gap, since a single session ID may span hours of inactivity."""
    return sessions.sessionize_visits(
        *inputs(spark, data_dir, "stg_web_events"), timedelta(minutes=gap_minutes)
    )


@job
def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily session drop-off across the product view, cart and checkout funnel."""
    return sessions.compute_funnel(*inputs(spark, data_dir, "stg_web_events"))


@job
def anonymous_event_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clickstream with anonymous events attributed to the customer who signed in during the session."""
    return sessions.backfill_customers(*inputs(spark, data_dir, "stg_web_events"))


@job
def daily_marketing_efficiency(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Report daily marketing spend, sessions, orders, new buyers and cost per new buyer."""
    tables = inputs(
        spark, data_dir, "stg_marketing_spend", "stg_web_events", *_SALES_TABLES
    )
    return marketing.compute_daily_efficiency(*tables, calendar)


@job
def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the channel of its customer's last touchpoint within a 30-day lookback window."""
    attributed_orders = marketing.attribute_last_touch(
        *inputs(spark, data_dir, *_SALES_TABLES, "stg_web_events")
    )
    return attributed_orders.select(
        "order_id", "channel", "touched_at", "gross_amount_usd"
    )


@job
def channel_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly return on ad spend (ROAS) per channel using last-touch attribution."""
    spend, *tables = inputs(
        spark, data_dir, "stg_marketing_spend", *_SALES_TABLES, "stg_web_events"
    )
    return marketing.return_on_spend(spend, marketing.attribute_last_touch(*tables))


@job
def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to channels by Markov removal effect, so earlier touchpoints also receive credit."""
    events, orders = inputs(spark, data_dir, "stg_web_events", "stg_orders")
    return journeys.compute_removal_effects(
        journeys.count_channel_transitions(
            marketing.extract_touchpoints(events), orders
        )
    )
