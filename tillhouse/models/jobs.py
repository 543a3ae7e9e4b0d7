"""Jobs that build each warehouse model directly from the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import CALENDAR
from tillhouse.models import intermediate, marts
from tillhouse.models.warehouse import Warehouse, inputs
from tillhouse.operators.timeseries import Calendar
from tillhouse.session import job


@job
def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customers with case-normalized names, emails and countries."""
    return Warehouse.over(spark, data_dir)["stg_customers"]


@job
def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the product catalogue with decimal list prices."""
    return Warehouse.over(spark, data_dir)["stg_products"]


@job
def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage order headers with their timestamp, date, and case-normalized status and currency."""
    return Warehouse.over(spark, data_dir)["stg_orders"]


@job
def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage order lines with integer quantities and decimal prices."""
    return Warehouse.over(spark, data_dir)["stg_order_items"]


@job
def stg_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage clickstream events with parsed timestamps and lowercase event types."""
    return Warehouse.over(spark, data_dir)["stg_web_events"]


@job
def stg_marketing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage marketing spend with parsed dates and lowercase channels."""
    return Warehouse.over(spark, data_dir)["stg_marketing_spend"]


@job
def stg_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage exchange rate quotes with parsed dates and uppercase currency codes."""
    return Warehouse.over(spark, data_dir)["stg_fx_rates"]


@job
def int_fx_daily_rates(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute the effective exchange rate for each calendar date and currency."""
    return Warehouse.over(spark, data_dir, calendar)["int_fx_daily_rates"]


@job
def int_order_items_enriched(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Enrich order lines with order attributes and amounts in USD and the order currency."""
    return Warehouse.over(spark, data_dir, calendar)["int_order_items_enriched"]


@job
def orders_at_known_rates(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Convert order totals to the order currency. Missing rates yield null instead of defaulting to 1.0."""
    tables = inputs(
        spark,
        data_dir,
        "stg_orders",
        "stg_order_items",
        "int_fx_daily_rates",
        calendar=calendar,
    )
    return intermediate.convert_order_totals(*tables)


@job
def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension."""
    return Warehouse.over(spark, data_dir)["dim_customers"]


@job
def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension."""
    return Warehouse.over(spark, data_dir)["dim_products"]


@job
def dim_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marketing channel dimension."""
    return Warehouse.over(spark, data_dir)["dim_channels"]


@job
def trading_calendar(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build the date dimension from the first to the last order date, flagging dates in the warehouse calendar."""
    orders = Warehouse.over(spark, data_dir)["stg_orders"]
    date_range = orders.agg(
        F.sequence(F.min("order_date"), F.max("order_date")).alias("days")
    )
    dates = marts.dim_dates(date_range.select(F.explode("days").alias("date_day")))
    return dates.withColumn("in_calendar", calendar.contains(F.col("date_day")))


@job
def fct_order_items(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build the sales fact table at order line grain."""
    return Warehouse.over(spark, data_dir, calendar)["fct_order_items"]


@job
def fct_orders(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build the sales fact table at order grain."""
    return Warehouse.over(spark, data_dir, calendar)["fct_orders"]


@job
def fct_marketing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marketing spend fact table, including cost per click."""
    return Warehouse.over(spark, data_dir)["fct_marketing_spend"]


@job
def fct_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clickstream fact table, including anonymous traffic."""
    return Warehouse.over(spark, data_dir)["fct_web_events"]
