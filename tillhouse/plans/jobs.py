"""Load, build and publish jobs. Without an `output_dir`, a job writes to a new scratch path in the shared folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.defaults import CALENDAR, CHECK_TIME, LOAD_TIME
from tillhouse.functions.dates import utc_now
from tillhouse.functions.numbers import money_sum
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.changes import apply_changes
from tillhouse.operators.timeseries import Calendar
from tillhouse.plans import build, scheduled
from tillhouse.plans.erasure import erase_accounts
from tillhouse.plans.load import Sources, load
from tillhouse.plans.nightly import NightlyRun
from tillhouse.quality.suites import WAREHOUSE_CHECKS
from tillhouse.session import job
from tillhouse.sources.database import Database
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.storage.catalog import MARTS, Catalog
from tillhouse.storage.workspace import new_scratch_path


@job
def load_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    database: Database | None = None,
) -> DataFrame:
    """Ingest the shop tables, the CSV exports and the latest rates into seven raw tables with load timestamps."""
    catalog = Catalog(spark, output_dir or new_scratch_path(spark, "load"))
    return load(catalog, Sources(spark, data_dir, database), loaded_at)


@job
def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Rebuild the whole warehouse from the raw tables: nine views and a star schema of eight tables."""
    catalog = Catalog(spark, output_dir or new_scratch_path(spark, "warehouse"))
    return build.rebuild(catalog, Warehouse.over(spark, data_dir, calendar))


@job
def warehouse_build_gated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Rebuild the warehouse, skipping everything downstream of a model that fails a data quality check."""
    catalog = Catalog(spark, output_dir or new_scratch_path(spark, "warehouse"))
    warehouse = Warehouse.over(spark, data_dir, calendar)
    with warehouse.sharing_lines():
        return build.publish_with_checks(catalog, warehouse, WAREHOUSE_CHECKS)


@job
def nightly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    checked_at: datetime = CHECK_TIME,
    calendar: Calendar = CALENDAR,
    database: Database | None = None,
) -> DataFrame:
    """Load, build, check and measure freshness. Rerunning with the same arguments resumes an interrupted run."""
    catalog = Catalog(spark, output_dir or new_scratch_path(spark, "nightly"))
    return NightlyRun(catalog, calendar, loaded_at, checked_at).run(
        Sources(spark, data_dir, database)
    )


@job
def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    name: str = "shop",
    apply_updates: bool = False,
    calendar: Calendar = CALENDAR,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Refresh a persistent warehouse, with views that other sessions can query as `<name>_<layer>.<model>`.

    `loaded_at` defaults to the current time. With `apply_updates`, change feeds are first applied to orders and order
    lines. The report describes the warehouse as seen by a new session, and is saved to `<output_dir>/refreshes`.
    """
    sources = read_tables(spark, data_dir, schemas.RAW_TABLES)
    for table, feed in schemas.CHANGE_FEEDS.items() if apply_updates else ():
        sources[table] = apply_changes(
            sources[table],
            read_table(spark, data_dir, feed),
            schemas.get_id_column(table),
        )
    return scheduled.refresh(
        Catalog(spark, output_dir, f"{name}_"),
        sources,
        calendar,
        loaded_at or utc_now(),
    )


@job
def erase_customers(spark: SparkSession, data_dir: str, accounts: str) -> DataFrame:
    """Erase accounts from the warehouse in `data_dir`. `accounts` is the path to a Parquet table of `customer_id`s."""
    return erase_accounts(spark, data_dir, spark.read.parquet(accounts))


@job
def sink_view(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Publish only the nine staging and intermediate views, for querying cleaned data without materializing it."""
    warehouse = Warehouse.over(spark, data_dir, calendar)
    views = [model for model in warehouse.models if not model.is_table]
    build.publish(Catalog(spark, new_scratch_path(spark, "views")), warehouse, views)
    return build.describe(warehouse, views)


@job
def sink_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layer: str | None = MARTS,
) -> DataFrame:
    """Publish the order line fact table partitioned by month, and return the totals for each partition."""
    catalog = Catalog(spark, output_dir or new_scratch_path(spark, "marts"))
    order_lines = Warehouse.over(spark, data_dir)["fct_order_items"]
    lines_with_month = order_lines.withColumn(
        "order_month", (F.col("order_date_key") / 100).cast("int")
    )
    published_df = catalog.publish_table(
        lines_with_month,
        "fct_order_items_by_month",
        layer,
        partition_by=["order_month"],
    )
    return published_df.groupBy("order_month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
        money_sum("gross_amount_usd").alias("gross_amount_usd"),
    )
