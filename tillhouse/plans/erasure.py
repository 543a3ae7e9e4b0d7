"""Erase customer accounts from the raw tables and marts stored in a warehouse folder.

Customer rows and events are deleted, including anonymous events from the same sessions. Orders are anonymised instead,
so revenue does not change. Clean copies of all affected tables are staged first. Only then is each table overwritten
with its copy, which removes all of its old files. If that step is interrupted, the next run completes it.

Quarantines, exports and the tables of incremental and streaming jobs are not covered.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import surrogate_key
from tillhouse.operators.combine import (
    broadcast_if_small,
    join_on_nullable_key,
    union_all,
)
from tillhouse.session import run_in_parallel, create_local_df
from tillhouse.storage.catalog import MARTS, RAW
from tillhouse.storage.files import Folder
from tillhouse.storage.workspace import materialize, release

CUSTOMER_TABLES = {
    "customers",
    "customer_versions",
    "dim_customers",
    "dim_customers_history",
}
EVENT_TABLES = {"web_events", "fct_web_events"}
ORDER_TABLES = {
    "orders",
    "shop_orders",
    "order_updates",
    "fct_orders",
    "fct_order_items",
}

_REPORT_SCHEMA = "table_name string, rows_deleted bigint, rows_anonymised bigint, row_count bigint, customer_count bigint"


def erase_accounts(spark: SparkSession, root: str, accounts: DataFrame) -> DataFrame:
    """Erase any number of `customer_id`s, and report the deleted, anonymised and remaining counts per table."""
    _finish_overwriting(spark, root)
    table_paths = {
        name: f"{layer}/{name}"
        for layer in (RAW, MARTS)
        for name in Folder(spark, f"{root}/{layer}").names()
        if name in CUSTOMER_TABLES | EVENT_TABLES | ORDER_TABLES
    }
    if not table_paths:
        raise FileNotFoundError(f"{root} holds no table that refers to customers")
    accounts = accounts.select(F.col("customer_id").cast("bigint")).dropna().distinct()
    materialized_accounts = materialize(
        accounts.withColumn("customer_key", surrogate_key("customer_id")), "accounts"
    )
    accounts = broadcast_if_small(materialized_accounts)

    tables = {
        name: spark.read.parquet(f"{root}/{path}") for name, path in table_paths.items()
    }
    writes = [
        partial(
            _write_clean_copy,
            name,
            marked,
            f"{root}/erasures/copies/{table_paths[name]}",
        )
        for name, marked in _mark(tables, accounts).items()
    ]
    affected_counts = {
        name: count
        for name, count in zip(tables, run_in_parallel(spark, writes), strict=True)
        if count
    }
    if affected_counts:
        commit_log = Folder(spark, f"{root}/erasures/steps")
        commit_log.create_text(
            f"{len(commit_log.names()):010d}.copied",
            " ".join(table_paths[name] for name in affected_counts),
        )
        _finish_overwriting(spark, root)

    # A table with no rows for the accounts has no sessions linked to them either, so sessions need no recheck.
    reloaded = {
        name: spark.read.schema(tables[name].schema).parquet(f"{root}/{path}")
        for name, path in table_paths.items()
    }
    remaining_counts = _compute_table_counts(_mark(reloaded, accounts)).collect()
    release(materialized_accounts)
    if failed_tables := [row.name for row in remaining_counts if row.affected]:
        raise RuntimeError(
            f"Erased accounts still appear in {', '.join(failed_tables)}; did another job write meanwhile?"
        )

    def get_erasure_counts(name: str) -> tuple[int, int]:
        return (
            (0, affected_counts.get(name, 0))
            if name in ORDER_TABLES
            else (affected_counts.get(name, 0), 0)
        )

    return create_local_df(
        spark,
        [
            (row.name, *get_erasure_counts(row.name), row.rows, row.customers)
            for row in remaining_counts
        ],
        _REPORT_SCHEMA,
    )


def _get_customer_column(table: DataFrame) -> str:
    """Return the name of the table's customer id or key column, preserving its case."""
    return next(
        name
        for name in table.columns
        if name.lower() in ("customer_id", "customer_key")
    )


def _mark(tables: Mapping[str, DataFrame], accounts: DataFrame) -> dict[str, DataFrame]:
    """Add `is_affected` to every table: true if a row references one of the accounts, otherwise null.

    The tables are shuffled only if `accounts` is too large to broadcast.
    """
    marked = {}
    for name, table in tables.items():
        customer_col = _get_customer_column(table)
        flagged_accounts = accounts.select(
            customer_col, F.lit(True).alias("is_affected")
        )
        marked[name] = join_on_nullable_key(
            table, flagged_accounts, customer_col, spread_by=table.columns[:2]
        )
    return marked


def _flag_anonymous_events(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Set `is_affected` on anonymous events in the given sessions. Empty session ids never match."""
    flagged_sessions = broadcast_if_small(
        sessions.where("session_id != ''")
    ).withColumn("is_theirs", F.lit(True))
    session_col = next(name for name in events.columns if name.lower() == "session_id")
    joined = join_on_nullable_key(
        events, flagged_sessions, session_col, spread_by=["event_id"]
    )
    is_affected = F.coalesce(
        "is_affected",
        F.when(F.isnull(_get_customer_column(events)), F.col("is_theirs")),
    )
    return joined.withColumn("is_affected", is_affected).drop("is_theirs")


def _write_clean_copy(name: str, marked: DataFrame, path: str) -> int:
    """Write a clean copy of a table and return the affected row count. Skip the write if no rows are affected."""
    affected_df = marked.where("is_affected")
    if name in EVENT_TABLES:
        affected_df = materialize(
            affected_df.select("session_id").distinct(), "sessions"
        )
    try:
        if affected_df.isEmpty():
            return 0
        if name in EVENT_TABLES:
            marked = _flag_anonymous_events(marked, affected_df)
        observation = Observation()
        clean_df = _cleaned(
            name, marked.observe(observation, F.count("is_affected").alias("affected"))
        )
        clean_df.write.parquet(path, "overwrite", compression="zstd")
        return observation.get["affected"]
    finally:
        release(affected_df)


def _cleaned(name: str, marked: DataFrame) -> DataFrame:
    is_unaffected = F.isnull("is_affected")
    customer_col = _get_customer_column(marked)
    if name in ORDER_TABLES:
        return marked.withColumn(
            customer_col, F.when(is_unaffected, F.col(customer_col))
        ).drop("is_affected")
    return marked.where(is_unaffected).drop("is_affected")


def _compute_table_counts(marked: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        table.agg(
            F.lit(name).alias("name"),
            F.count("is_affected").alias("affected"),
            F.count("*").alias("rows"),
            F.count_distinct(_get_customer_column(table)).alias("customers"),
        )
        for name, table in marked.items()
    )


def _finish_overwriting(spark: SparkSession, root: str) -> None:
    """Overwrite tables with their staged copies, then truncate the copies, since later erasures would miss them."""
    commit_log = Folder(spark, f"{root}/erasures/steps")

    def overwrite_table(table_path: str) -> None:
        spark.read.parquet(f"{root}/erasures/copies/{table_path}").write.parquet(
            f"{root}/{table_path}", mode="overwrite"
        )

    def truncate_copy(table_path: str) -> None:
        spark.range(0).write.parquet(
            f"{root}/erasures/copies/{table_path}", mode="overwrite"
        )

    for state, action, next_state in [
        ("copied", overwrite_table, "overwritten"),
        ("overwritten", truncate_copy, "done"),
    ]:
        if (entries := commit_log.names()) and entries[-1].endswith(state):
            table_paths = commit_log.read_text(entries[-1])
            run_in_parallel(
                spark,
                [partial(action, table_path) for table_path in table_paths.split()],
            )
            commit_log.create_text(f"{len(entries):010d}.{next_state}", table_paths)
