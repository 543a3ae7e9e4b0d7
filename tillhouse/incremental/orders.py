"""Incremental loading of the orders table and the order fact from change data capture (CDC) feeds."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import Period, key_date
from tillhouse.incremental.loads import Inbox
from tillhouse.models import staging
from tillhouse.models.intermediate import order_items_enriched
from tillhouse.models.marts import FCT_ORDERS_SCHEMA, fct_orders
from tillhouse.operators.changes import diff_snapshots, get_latest_records
from tillhouse.operators.combine import union_all
from tillhouse.operators.keyset import KeySet, key_set
from tillhouse.storage.versioned import Position, VersionedTable
from tillhouse.storage.workspace import materialize, release

_CHANGE_COLUMNS = ("update_id", "is_deleted")


def orders_table(
    spark: SparkSession, path: str, period: Period = "day"
) -> VersionedTable:
    """Return the versioned table of staged orders, each with its last applied update id.

    Deleted orders are kept as tombstones so that an older, late-arriving update cannot reinsert them.
    """
    schema = (
        "order_id bigint, customer_id bigint, ordered_at timestamp_ntz, order_date date, order_status string, "
        "currency_code string, update_id bigint, is_deleted boolean"
    )
    return VersionedTable(spark, path, schema, F.col("order_date"), period)


def initialize_orders(table: VersionedTable, orders: DataFrame) -> None:
    """Create the orders table from staged orders if it does not exist."""
    if not table.exists:
        table.commit(
            orders.withColumns(
                {"update_id": F.lit(None).cast("bigint"), "is_deleted": F.lit(False)}
            )
        )


def apply_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply raw updates, keeping each order's highest update id regardless of arrival order or duplicates."""
    return get_latest_records(
        existing.unionByName(staging.orders(updates, keep=_CHANGE_COLUMNS)),
        ["order_id"],
        ["update_id"],
    )


def merge_updates(
    table: VersionedTable,
    updates: DataFrame,
    position: Position | None = None,
    within: Collection[str] | None = None,
) -> None:
    """Merge a batch of raw updates into an orders table. `within` lists the affected partitions, if known."""
    table.merge(
        updates.select("order_id"),
        lambda existing: apply_updates(existing, updates),
        position,
        within,
    )


def read_active_orders(table: VersionedTable) -> DataFrame:
    """Read non-deleted orders with their `last_update_id`, which is null for orders that were never updated."""
    return (
        table.read()
        .where(~F.col("is_deleted"))
        .drop("is_deleted")
        .withColumnRenamed("update_id", "last_update_id")
    )


def order_fact_table(
    spark: SparkSession, path: str, period: Period = "day"
) -> VersionedTable:
    """Return the versioned order fact table."""
    return VersionedTable(
        spark, path, FCT_ORDERS_SCHEMA, key_date(F.col("order_date_key")), period
    )


@dataclass(frozen=True)
class OrderSources:
    """Inputs to the order fact: the staged snapshots, the daily FX rates and the two raw change feeds."""

    orders: DataFrame
    lines: DataFrame
    daily_rates: DataFrame
    order_updates: DataFrame
    line_updates: DataFrame

    def line_owners(self) -> DataFrame:
        """Map each line item to every order it has ever belonged to."""
        return union_all(
            lines.select("order_item_id", "order_id")
            for lines in (self.lines, self.line_updates)
        )


def refresh_order_fact(
    table: VersionedTable, sources: OrderSources, order_inbox: Inbox, line_inbox: Inbox
) -> None:
    """Build the fact table from the snapshots if missing, then recompute orders affected by pending deliveries."""
    if not table.exists:
        table.commit(
            fct_orders(
                order_items_enriched(sources.lines, sources.orders, sources.daily_rates)
            )
        )
    # Track a separate offset per feed, since one may be loaded later than the other.
    order_offset, line_offset = table.position or (0, 0)
    new_headers, new_order_offset = _read_pending_deliveries(
        order_inbox, order_offset, sources.order_updates
    )
    new_lines, new_line_offset = _read_pending_deliveries(
        line_inbox, line_offset, sources.line_updates
    )
    if (new_order_offset, new_line_offset) == (order_offset, line_offset):
        return

    with key_set(new_lines.select("order_item_id")) as line_ids:
        parent_order_ids = line_ids.pick(sources.line_owners()).select("order_id")
        with key_set(
            new_headers.select("order_id").union(parent_order_ids)
        ) as affected_ids:
            changes = materialize(
                diff_order_fact(
                    affected_ids.pick(table.read()),
                    _recompute_fact_rows(sources, affected_ids),
                ),
                "changes",
            )
    apply_fact_changes(table, changes, [new_order_offset, new_line_offset])
    release(changes)


def diff_order_fact(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return each changed `order_id` with its `old` and `new` fact rows. A missing row is null."""
    return diff_snapshots(existing, recomputed, "order_id", existing.columns).select(
        "order_id", "old", "new"
    )


def apply_fact_changes(
    table: VersionedTable, changes: DataFrame, position: Position | None = None
) -> None:
    """Apply a materialized `diff_order_fact` result. Only partitions containing an `old` row are rewritten."""
    old_rows, new_rows = (
        changes.where(F.isnotnull(side)).select(f"{side}.*") for side in ("old", "new")
    )
    partitions = table.partitions_of(old_rows)
    unchanged = table.read(partitions).join(
        changes.select("order_id"), "order_id", "left_anti"
    )
    table.commit(unchanged.unionByName(new_rows), position, partitions)


def _read_pending_deliveries(
    inbox: Inbox, offset: int, feed: DataFrame
) -> tuple[DataFrame, int]:
    """Return the rows of all deliveries after `offset`, and the latest delivery number."""
    pending = {
        delivery_id: df
        for delivery_id, df in inbox.deliveries(offset).items()
        if delivery_id > offset
    }
    return union_all(pending.values()) if pending else feed.limit(0), max(
        pending, default=offset
    )


def _recompute_fact_rows(sources: OrderSources, order_ids: KeySet) -> DataFrame:
    """Recompute fact rows for the given orders with all updates applied. Only their updates are shuffled."""

    def get_current_rows(
        snapshot: DataFrame, updates: DataFrame, key: str
    ) -> DataFrame:
        versions = union_all(
            [order_ids.pick(snapshot).withColumn("is_deleted", F.lit(False)), updates]
        )
        return (
            get_latest_records(versions, [key], ["update_id"])
            .where("NOT is_deleted")
            .drop(*_CHANGE_COLUMNS)
        )

    order_updates = order_ids.pick(
        staging.orders(sources.order_updates, keep=_CHANGE_COLUMNS)
    )
    # Include every update to a line item, since the latest may reassign it to another order.
    line_ids = order_ids.pick(sources.line_owners()).select("order_item_id")
    line_updates = sources.line_updates.join(line_ids, "order_item_id", "left_semi")
    lines = get_current_rows(
        sources.lines,
        staging.order_items(line_updates, keep=_CHANGE_COLUMNS),
        "order_item_id",
    )
    orders = get_current_rows(sources.orders, order_updates, "order_id")
    return fct_orders(order_items_enriched(lines, orders, sources.daily_rates))
