"""Change detection for sources that only provide full snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models import staging
from tillhouse.operators.changes import diff_snapshots

_COMPARED_COLUMNS = ("customer_id", "ordered_at", "order_status", "currency_code")


def diff_order_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return orders inserted, deleted or updated between two raw snapshots, ignoring differences removed by staging."""
    return diff_snapshots(
        staging.orders(old), staging.orders(new), "order_id", _COMPARED_COLUMNS
    ).select(
        "order_id",
        "change_type",
        "changed_columns",
        F.col("old.order_status").alias("old_status"),
        F.col("new.order_status").alias("new_status"),
    )
