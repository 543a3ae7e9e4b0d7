"""Running totals maintained in a versioned table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import cached
from tillhouse.storage.versioned import VersionedTable


def add_to_totals(
    table: VersionedTable, deltas: DataFrame, key_cols: Sequence[str], batch_id: int
) -> None:
    """Add a batch's deltas to the stored totals by key, exactly once. `key_cols` must include the table's date column.

    The first non-key column must be a row count. Deltas may be negative, and a group whose count reaches 0 is removed.
    """
    if table.has_applied(batch_id):
        return
    measure_cols = [column for column in deltas.columns if column not in key_cols]

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *[F.sum(column).alias(column) for column in measure_cols]
        )

    with cached(sum_by_key(deltas)) as net_deltas:
        affected_partitions = table.partitions_of(net_deltas)
        totals = sum_by_key(
            table.read(affected_partitions).unionByName(net_deltas)
        ).where(F.col(measure_cols[0]) != 0)
        table.commit(totals, batch_id, replacing=affected_partitions)
