"""Jobs that run check suites, individual checks, audits and profiling on a data directory."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.defaults import CALENDAR, LOAD_TIME, ORDER_STATUSES
from tillhouse.functions.numbers import line_amount
from tillhouse.models import staging
from tillhouse.models.warehouse import Warehouse, inputs
from tillhouse.operators.changes import apply_changes
from tillhouse.operators.combine import union_all
from tillhouse.operators.timeseries import Calendar
from tillhouse.quality import (
    bridge,
    fx_audit,
    profile,
    suites,
    timeliness,
    violations,
    volumes,
)
from tillhouse.quality.checks import Check, run_checks
from tillhouse.session import run_in_parallel, job, materialize_locally
from tillhouse.sources.tables import read_table, read_tables

_FOREIGN_KEYS = {
    **schemas.SHOP_FOREIGN_KEYS,
    "web_events": {"customer_id": "shop_customers"},
}


@job
def quality_staging(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Run the 24 checks on staging and intermediate models and report failure counts."""
    return run_checks(suites.STAGING_CHECKS, Warehouse.open(spark, data_dir, calendar))


@job
def quality_marts(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Run the 37 checks on the star schema and report failure counts."""
    return _check_marts(suites.MART_CHECKS, Warehouse.open(spark, data_dir, calendar))


@job
def quality_report(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Run all 61 checks in a single pass and report failure counts."""
    return _check_marts(
        suites.WAREHOUSE_CHECKS, Warehouse.open(spark, data_dir, calendar)
    )


def _check_marts(checks: Sequence[Check], warehouse: Warehouse) -> DataFrame:
    with warehouse.sharing_lines():
        return materialize_locally(run_checks(checks, warehouse))


@job
def source_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the shop extracts against the source database's key and not-null constraints."""
    report = run_checks(
        suites.SHOP_CONSTRAINTS, read_tables(spark, data_dir, schemas.SHOP_TABLES)
    )
    return report.withColumnRenamed("model", "table_name")


@job
def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Report the time since each raw table's last load, with a warning after one day and an error after two."""
    return timeliness.check_freshness(
        read_tables(spark, data_dir, schemas.RAW_TABLES), as_of
    )


@job
def check_unique(
    spark: SparkSession,
    data_dir: str,
    table: str = "web_events",
    column: str = "event_id",
) -> DataFrame:
    """List the duplicate values in a column that should be unique."""
    return violations.find_duplicates(Warehouse.open(spark, data_dir)[table], column)


@job
def check_not_null(
    spark: SparkSession,
    data_dir: str,
    table: str = "stg_web_events",
    column: str = "event_id",
) -> DataFrame:
    """List the rows in which a required column is null."""
    return violations.not_null(Warehouse.open(spark, data_dir)[table], column)


@job
def check_accepted_values(
    spark: SparkSession,
    data_dir: str,
    table: str = "stg_orders",
    column: str = "order_status",
    values: Sequence[str] = ORDER_STATUSES,
) -> DataFrame:
    """List and count the values of a column that are not in the accepted list."""
    return violations.accepted_values(
        Warehouse.open(spark, data_dir)[table], column, values
    )


@job
def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders, order lines and events that reference a missing customer, order or product."""
    raw_tables = read_tables(spark, data_dir, [*schemas.SHOP_TABLES, "web_events"])

    def build_orphan_report(child: str, column: str, parent: str) -> DataFrame:
        return violations.find_orphans(
            raw_tables[child], column, raw_tables[parent], column
        ).select(
            F.lit(child).alias("child_table"),
            F.lit(column).alias("column_name"),
            F.col(schemas.get_id_column(child)).alias("child_id"),
            F.col(column).alias("missing_id"),
        )

    tasks = [
        partial(build_orphan_report, child, *fk)
        for child, fks in _FOREIGN_KEYS.items()
        for fk in fks.items()
    ]
    return union_all(run_in_parallel(spark, tasks))


@job
def check_expression(
    spark: SparkSession,
    data_dir: str,
    table: str = "fct_order_items",
    rules: Sequence[str] = ("gross_amount_usd >= 0", "quantity > 0"),
    show: Sequence[str] = ("order_item_id", "order_id", "quantity", "gross_amount_usd"),
) -> DataFrame:
    """List the rows that violate business rules written as SQL conditions, once per violated rule."""
    return violations.find_rule_violations(
        Warehouse.open(spark, data_dir)[table], rules
    ).select("rule", *show)


@job
def check_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose published total differs by more than a cent from their line total after updates."""
    orders, lines, updates = inputs(
        spark, data_dir, "fct_orders", "stg_order_items", "order_item_updates"
    )
    current_lines = apply_changes(lines, updates, "order_item_id").withColumn(
        "gross_amount_usd", line_amount()
    )
    return violations.find_amount_mismatches(
        orders, current_lines, "order_id", "gross_amount_usd"
    )


@job
def currency_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quote and order counts for each currency that has daily rates."""
    return fx_audit.compute_currency_coverage(
        *inputs(spark, data_dir, "stg_orders", "stg_fx_rates")
    )


@job
def fx_quote_gaps(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Report daily gaps in the exchange rate feed and the number of orders affected."""
    return fx_audit.flag_quote_gaps(
        *inputs(spark, data_dir, "stg_orders", "stg_fx_rates"), calendar
    )


@job
def fx_conversion_audit(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Break down revenue by whether its exchange rate was quoted that day, forward-filled or missing."""
    return fx_audit.audit_conversions(
        *inputs(spark, data_dir, "stg_orders", "stg_order_items", "stg_fx_rates"),
        calendar
    )


@job
def revenue_bridge(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Reconcile daily revenue from the source order lines to reportable revenue in the star schema."""
    star_tables = ("fct_order_items", "dim_dates", "dim_customers", "dim_products")
    return bridge.build_revenue_bridge(
        *inputs(
            spark,
            data_dir,
            "stg_orders",
            "stg_order_items",
            *star_tables,
            calendar=calendar
        )
    )


@job
def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Flag the days on which order, line, event or spend row counts deviate sharply from their historical baseline."""
    warehouse = Warehouse.open(spark, data_dir)
    orders = warehouse["stg_orders"]
    lines_per_order = warehouse["stg_order_items"].groupBy("order_id").count()
    sources = {
        "shop_orders": orders.select("order_date", F.lit(1)),
        "shop_order_items": orders.join(lines_per_order, "order_id").select(
            "order_date", "count"
        ),
        "web_events": warehouse["stg_web_events"].select(
            F.col("event_at").cast("date"), F.lit(1)
        ),
        "marketing_spend": warehouse["stg_marketing_spend"].select(
            "spend_date", F.lit(1)
        ),
    }
    normalized_sources = {
        name: df.toDF("date_day", "rows") for name, df in sources.items()
    }
    return volumes.detect_volume_anomalies(
        volumes.compute_daily_volumes(normalized_sources, calendar)
    )


@job
def event_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag per event date, to help determine when a day's metrics are final."""
    events = staging.web_events(
        read_table(spark, data_dir, "web_events"), keep=[schemas.LOADED_AT]
    )
    return timeliness.compute_event_lateness(events)


@job
def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, empty string and approximate distinct counts for every raw column, in one scan per table."""
    raw_tables = read_tables(spark, data_dir, schemas.RAW_TABLES)
    return profile.profile_columns(
        {name: df.drop(schemas.LOADED_AT) for name, df in raw_tables.items()}
    )


@job
def approx_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    table: str = "web_events",
    columns: Sequence[str] = ("customer_id", "session_id", "page_url"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find the values that account for a large share of a table's rows, which distort averages and skew joins."""
    return profile.find_heavy_hitters(
        Warehouse.open(spark, data_dir)[table], columns, min_share
    )
