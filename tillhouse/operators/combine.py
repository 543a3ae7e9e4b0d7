"""Join and union helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if a flat DataFrame's estimated size is within `max_bytes`. Larger ones use a shuffle join.

    Spark cannot reliably estimate a derived DataFrame's size at planning time. By the time adaptive query execution
    (AQE) knows it, the large side of the join is often already being shuffled.
    """
    return (
        F.broadcast(df)
        if df.agg(estimate_size_in_bytes(df)).first()[0] <= max_bytes
        else df
    )


def estimate_size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of a DataFrame with a flat schema."""
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    return F.zeroifnull(F.sum(sum(string_sizes, F.lit(8 * (len(df.columns) + 1)))))


def join_skewed_to_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to one that was just aggregated by the join key.

    AQE splits skewed partitions only if both sides come directly from a shuffle, and Spark would skip the shuffle
    on the aggregated side. Wrapping its join key in a no-op expression forces that shuffle.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    return df.join(
        agg_df.withColumns({name: F.greatest(name, name) for name in join_keys}),
        join_keys,
        how,
    )


def star_join(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left join dimensions to a fact table. Unmatched fact rows are kept with null attributes.

    `dimensions` maps each foreign key in the fact table to the dimension whose first column it references. No join
    hints are used: Spark broadcasts dimensions it measures as small, and otherwise splits skewed partitions.
    """
    for key, dimension in dimensions.items():
        fact = fact.join(
            dimension.withColumnRenamed(dimension.columns[0], key), key, "left"
        )
    return fact


def join_on_nullable_key(
    left_df: DataFrame, right_df: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left join on a frequently null key, salting null keys with a hash of the `spread_by` columns to avoid skew."""
    salt = F.xxhash64(*spread_by).cast(left_df.schema[key].dataType)
    join_condition = (F.coalesce(key, salt) == F.col("_other_key")) & F.isnotnull(key)
    return left_df.join(
        right_df.withColumnRenamed(key, "_other_key"), join_condition, "left"
    ).drop("_other_key")
