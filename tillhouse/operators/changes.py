"""Change data capture (CDC) and snapshot operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by `order_by`. Nulls sort first and the remaining columns break ties.

    Uses an aggregate rather than a window, so each task reduces a skewed key to one row before the shuffle.
    """
    other_columns = [column for column in df.columns if column not in (*key, *order_by)]
    latest_df = df.groupBy(*key).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_row")
    )
    return latest_df.select(*key, "_row.*").select(*df.columns)


def apply_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    key: str,
    sequence: str = "update_id",
    delete_flag: str = "is_deleted",
) -> DataFrame:
    """Apply a change feed to a snapshot, upserting or deleting each key according to its highest-sequence change."""
    upserts_df = get_latest_records(
        changes.select(*snapshot.columns, sequence, delete_flag), [key], [sequence]
    ).where(~F.col(delete_flag))
    unchanged_df = snapshot.join(changes.select(key).distinct(), key, "left_anti")
    return unchanged_df.unionByName(upserts_df.select(*snapshot.columns))


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key that was inserted, deleted or changed in any of `columns`.

    For changed rows, `changed_columns` lists the differing columns alphabetically. The `old` and `new` structs
    hold the before and after values, and are null when the key is missing from that snapshot.
    """
    joined_df = old_df.select(key, F.struct(*columns).alias("old")).join(
        new_df.select(key, F.struct(*columns).alias("new")), key, "full"
    )
    before, after = F.col("old"), F.col("new")
    change_type = (
        F.when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("changed")
    )
    changed_columns = [
        F.when(~before[column].eqNullSafe(after[column]), column)
        for column in sorted(columns)
    ]
    return joined_df.where(~before.eqNullSafe(after)).select(
        key,
        change_type.alias("change_type"),
        F.when(change_type == "changed", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        "old",
        "new",
    )
