"""Fixed-size, mergeable sketches that tasks build independently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8% in at most 16 KiB.
_LOG_REGISTERS = 14

# Sketches are first merged in groups of this many partitions, so no single task merges all sketches of a large scan.
_MERGE_FAN_IN = 256


def build_hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values. Hashing first supports any type and empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _LOG_REGISTERS
    )


def estimate_distinct_count(sketch_col: str) -> Column:
    """Merge a group's sketches and estimate the distinct count. Returns 0 if there are no sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def with_merge_group(df: DataFrame) -> DataFrame:
    """Add `merge_group`, the grouping key for merging a whole table's sketches in two stages."""
    return df.withColumn("merge_group", F.floor(F.spark_partition_id() / _MERGE_FAN_IN))
