"""SCD Type 2 customer dimension and point-in-time customer lookups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.changes import get_latest_records
from tillhouse.operators.combine import union_all
from tillhouse.operators.timeline import asof_join
from tillhouse.schemas import LOADED_AT
from tillhouse.session import cached
from tillhouse.storage.versioned import VersionedTable

TRACKED_COLUMNS = ("first_name", "last_name", "email", "country_code")


def history_table(spark: SparkSession, path: str, num_buckets: int) -> VersionedTable:
    """Return the SCD2 table, with one row per customer and version of the tracked columns, bucketed by customer ID."""
    schema = (
        "customer_id bigint, version_no int, first_name string, last_name string, email string, country_code string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    )
    return VersionedTable(spark, path, schema, F.col("customer_id"), num_buckets)


def build_full_history(prior_loads: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Build the full SCD2 history from prior loads and the current snapshot."""
    return _build_scd2_versions(
        _to_observations(prior_loads, in_snapshot=False).union(
            _to_observations(snapshot, in_snapshot=True)
        )
    )


def initialize_history(table: VersionedTable, prior_loads: DataFrame) -> None:
    """Initialize the history table from prior loads of staged customers, unless it already exists."""
    if not table.exists:
        table.commit(
            _build_scd2_versions(_to_observations(prior_loads, in_snapshot=False))
        )


def merge_snapshot(
    table: VersionedTable, snapshot: DataFrame, prior_loads: DataFrame | None = None
) -> None:
    """Merge a full staged snapshot: close changed versions, insert new ones, and update `is_current`.

    Only buckets with changed customers are rewritten. A snapshot no newer than the last one merged is treated as a
    replay and ignored. The history does not record loads in which nothing changed. If the snapshot may predate loads
    already stored, pass those as `prior_loads` so they can close a version that the snapshot opens.
    """
    min_loaded_at, max_loaded_at = snapshot.agg(
        F.min(LOADED_AT), F.max(LOADED_AT)
    ).first()
    observations = _to_observations(snapshot, in_snapshot=True)
    if prior_loads is not None and min_loaded_at is not None:
        observations = observations.union(
            _to_observations(
                prior_loads.where(
                    F.col(LOADED_AT) > timestamp_ntz_literal(min_loaded_at)
                ),
                in_snapshot=False,
            )
        )

    with cached(_find_changed_customers(table.read(), snapshot)) as changed_ids:

        def rebuild_versions(existing: DataFrame) -> DataFrame:
            existing_observations = _to_observations(
                existing.withColumnRenamed("valid_from", LOADED_AT), in_snapshot=False
            )
            return _build_scd2_versions(
                existing_observations.union(
                    observations.join(changed_ids, "customer_id", "left_semi")
                )
            )

        table.merge(
            changed_ids,
            rebuild_versions,
            max_loaded_at and max_loaded_at.isoformat(timespec="microseconds"),
        )


def country_at_order(
    orders: DataFrame, prior_loads: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Return each order with the customer's country at order time and their current country.

    Orders that predate the customer's first observation use the country from that observation.
    """
    observations = union_all(
        [
            _to_observations(prior_loads, in_snapshot=False),
            _to_observations(snapshot, in_snapshot=True),
        ]
    )
    country_history = _deduplicate_per_load(
        observations.select("customer_id", "seen_at", "in_snapshot", "country_code")
    )
    orders_with_country = asof_join(
        orders.select("order_id", "customer_id", "ordered_at"),
        country_history.select(
            "customer_id", "seen_at", F.col("country_code").alias("country_at_order")
        ),
        ["customer_id"],
        "ordered_at",
        "seen_at",
        direction="backward_else_forward",
    )
    current_countries = snapshot.select(
        "customer_id", F.col("country_code").alias("current_country")
    )
    return orders_with_country.join(current_countries, "customer_id", "left").select(
        "order_id", "customer_id", "ordered_at", "country_at_order", "current_country"
    )


def _find_changed_customers(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the IDs of new, reactivated, deleted or updated customers.

    A customer counts as updated if their latest version differs from, or starts after, their snapshot row.
    """
    latest = history.where(F.isnull("valid_to"))
    latest = latest.select(
        "customer_id",
        "valid_from",
        "is_current",
        F.struct(*TRACKED_COLUMNS).alias("stored"),
    )
    joined = latest.join(
        snapshot.select(
            "customer_id", LOADED_AT, F.struct(*TRACKED_COLUMNS).alias("seen")
        ),
        "customer_id",
        "full",
    )
    matches_snapshot = (
        F.col("is_current")
        & (F.col("stored") == F.col("seen"))
        & (F.col("valid_from") <= F.col(LOADED_AT))
    )
    is_unchanged = F.when(F.isnull("seen"), ~F.col("is_current")).otherwise(
        matches_snapshot
    )
    return joined.where(~is_unchanged.eqNullSafe(True)).select("customer_id")


def _to_observations(customers: DataFrame, in_snapshot: bool) -> DataFrame:
    return customers.select(
        "customer_id",
        F.col(LOADED_AT).alias("seen_at"),
        F.lit(in_snapshot).alias("in_snapshot"),
        *TRACKED_COLUMNS,
    )


def _deduplicate_per_load(observations: DataFrame) -> DataFrame:
    """Keep one observation per customer and load, preferring the snapshot row."""
    return get_latest_records(observations, ["customer_id", "seen_at"], ["in_snapshot"])


def _build_scd2_versions(observations: DataFrame) -> DataFrame:
    """Collapse consecutive unchanged observations into SCD2 versions.

    Each customer's window partition holds at most one row per load.
    """
    customer_window = Window.partitionBy("customer_id")
    ordered_window = customer_window.orderBy("seen_at")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    version_starts = (
        _deduplicate_per_load(observations)
        .withColumns(
            {
                "previous": F.lag(tracked_values).over(ordered_window),
                "is_customer": F.max("in_snapshot").over(customer_window),
            }
        )
        .where(~tracked_values.eqNullSafe(F.col("previous")))
    )
    valid_to = F.lead("seen_at").over(ordered_window)
    return version_starts.select(
        "customer_id",
        F.row_number().over(ordered_window).alias("version_no"),
        *TRACKED_COLUMNS,
        F.col("seen_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        (valid_to.isNull() & F.col("is_customer")).alias("is_current"),
    )
