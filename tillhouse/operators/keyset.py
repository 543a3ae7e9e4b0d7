"""Filter a large DataFrame by a much smaller set of keys."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.combine import MAX_BROADCAST_BYTES, estimate_size_in_bytes
from tillhouse.session import cached


@dataclass(frozen=True)
class KeySet:
    """Distinct keys with a precomputed range filter and null-safe join conditions.

    IDs roughly increase over time, so the range filter lets scans skip most older files.
    """

    keys: DataFrame
    is_same: list[Column]
    in_range: Column

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return df.where(self.in_range).join(self.keys, self.is_same, "left_semi")

    def omit(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return df.join(self.keys, self.is_same, "left_anti")


@contextmanager
def key_set(keys: DataFrame) -> Iterator[KeySet]:
    """Deduplicate and cache `keys` within a context. One aggregation finds their range and whether to broadcast."""
    id_columns = [name for name, data_type in keys.dtypes if data_type == "bigint"]
    with cached(
        keys.distinct().toDF(*[f"_{name}" for name in keys.columns])
    ) as distinct_keys:
        ranges = [
            F.struct(
                F.min(f"_{name}"), F.max(f"_{name}"), F.bool_or(F.isnull(f"_{name}"))
            )
            for name in id_columns
        ]
        size_bytes, *ranges = distinct_keys.agg(
            estimate_size_in_bytes(distinct_keys), *ranges
        ).first()
        in_range = F.lit(size_bytes > 0)
        for name, (min_id, max_id, has_null) in zip(id_columns, ranges, strict=True):
            in_range &= F.col(name).between(min_id, max_id) | (
                F.isnull(name) & F.lit(bool(has_null))
            )
        join_conditions = [
            F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys.columns
        ]
        yield KeySet(
            (
                F.broadcast(distinct_keys)
                if size_bytes <= MAX_BROADCAST_BYTES
                else distinct_keys
            ),
            join_conditions,
            in_range,
        )
