"""Incremental refresh jobs. Rerunning a job with the same `output_dir` processes only new files.

`period` and `buckets` control how a new table is partitioned. An existing table keeps its layout.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import CALENDAR
from tillhouse.functions.dates import Period
from tillhouse.incremental import customers, orders, rates, snapshots
from tillhouse.incremental.events import EventFact
from tillhouse.incremental.loads import Inbox, even_cuts, pending_batches
from tillhouse.models import staging
from tillhouse.models.warehouse import inputs
from tillhouse.operators.timeseries import Calendar
from tillhouse.schemas import LOADED_AT
from tillhouse.session import job
from tillhouse.sources.tables import read_table
from tillhouse.storage.workspace import new_scratch_path


@job
def merge_order_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    period: Period = "month",
) -> DataFrame:
    """Merge the change feed into the orders table in batches by load time."""
    path = f"{output_dir or new_scratch_path(spark, 'merge')}/orders"
    table = orders.orders_table(spark, path, period)
    inbox = Inbox(spark, data_dir, "order_updates", path)
    orders.initialize_orders(table, *inputs(spark, data_dir, "stg_orders"))
    for batch, position in pending_batches(
        inbox, table.position, partial(even_cuts, batches=batches)
    ):
        orders.merge_updates(table, batch, position)
    return orders.read_active_orders(table)


@job
def incremental_fct_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = "month",
) -> DataFrame:
    """Refresh the order fact table, recomputing only the orders whose header or lines changed."""
    path = f"{output_dir or new_scratch_path(spark, 'refresh')}/fct_orders"
    change_feeds = ("order_updates", "order_item_updates")
    snapshot_tables = ("stg_orders", "stg_order_items", "int_fx_daily_rates")
    sources = orders.OrderSources(
        *inputs(spark, data_dir, *snapshot_tables, *change_feeds)
    )
    table = orders.order_fact_table(spark, path, period)
    orders.refresh_order_fact(
        table, sources, *[Inbox(spark, data_dir, feed, path) for feed in change_feeds]
    )
    return table.read()


@job
def fx_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = CALENDAR,
    period: Period = "month",
) -> DataFrame:
    """Restate the order fact table with corrected FX rates and return the orders whose amounts changed."""
    *sales, quotes, payloads = inputs(
        spark, data_dir, "stg_orders", "stg_order_items", "stg_fx_rates", "fx_payloads"
    )
    fact = rates.RestatedFact(
        spark,
        f"{output_dir or new_scratch_path(spark, 'rates')}/restated",
        calendar,
        period,
    )
    fact.start(*sales, quotes)
    fact.restate(*sales, rates.apply_quote_corrections(quotes, payloads))
    return fact.report.read()


@job
def incremental_fct_web_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = (datetime(2025, 12, 1), datetime(2026, 1, 1)),
) -> DataFrame:
    """Upsert new clickstream loads into the event fact table, keeping the latest record for each event."""
    base_dir = output_dir or new_scratch_path(spark, "upsert")
    fact = EventFact(spark, base_dir)
    fact.refresh(
        Inbox(spark, data_dir, "web_events", f"{base_dir}/fct_web_events"), cuts
    )
    return fact.read()


@job
def dim_customers_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, buckets: int = 32
) -> DataFrame:
    """Merge the customer snapshot into the SCD Type 2 history table."""
    prior_loads, snapshot = _read_customer_loads(spark, data_dir)
    path = f"{output_dir or new_scratch_path(spark, 'history')}/dim_customers_history"
    table = customers.history_table(spark, path, buckets)
    customers.initialize_history(table, prior_loads)
    customers.merge_snapshot(table, snapshot, prior_loads)
    return table.read()


@job
def orders_country_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer's country as of each order, so later country changes do not affect historical sales."""
    return customers.country_at_order(
        *inputs(spark, data_dir, "stg_orders"), *_read_customer_loads(spark, data_dir)
    )


@job
def compare_order_snapshots(
    spark: SparkSession, data_dir: str, new_data_dir: str
) -> DataFrame:
    """List the orders that were inserted, deleted or changed between the snapshots in two input directories."""
    return snapshots.diff_order_snapshots(
        *[
            read_table(spark, input_dir, "shop_orders")
            for input_dir in (data_dir, new_data_dir)
        ]
    )


def _read_customer_loads(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    raw_tables = inputs(spark, data_dir, "customer_versions", "shop_customers")
    return [staging.customers(table, keep=[LOADED_AT]) for table in raw_tables]
