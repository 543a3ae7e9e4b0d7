"""Single-pass profiling of raw tables."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.combine import union_all
from tillhouse.operators.sketches import (
    build_hll_sketch,
    estimate_distinct_count,
    with_merge_group,
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and empty string counts and an approximate distinct count per table and column."""
    return union_all(
        _profile_table(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _profile_table(df: DataFrame) -> DataFrame:
    def sum_or_zero(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    partial_aggs = [F.count("*").alias("rows")]
    final_aggs = []
    for name, data_type in df.dtypes:
        is_empty = F.col(name) == "" if data_type == "string" else F.lit(False)
        partial_aggs += [
            F.count_if(F.col(name).isNull()).alias(f"{name}_nulls"),
            F.count_if(is_empty).alias(f"{name}_empty"),
            build_hll_sketch(name).alias(f"{name}_sketch"),
        ]
        final_aggs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                sum_or_zero("rows").alias("row_count"),
                sum_or_zero(f"{name}_nulls").alias("null_count"),
                sum_or_zero(f"{name}_empty").alias("empty_count"),
                estimate_distinct_count(f"{name}_sketch").alias("distinct_estimate"),
            )
        )
    column_stats = (
        with_merge_group(df)
        .groupBy("merge_group")
        .agg(*partial_aggs)
        .agg(F.array(*final_aggs).alias("columns"))
    )
    return column_stats.select(F.inline("columns"))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values that occur in at least `min_share` of a column's rows, as strings with estimated row counts.

    A frequent-items sketch per column avoids shuffling every distinct value. It is sized to keep the count error
    under 10% of the threshold: no value above the threshold is missed, and none below 80% of it is reported.
    """
    max_items_tracked = math.ceil(40 / min_share)
    top_k = math.ceil(1.25 / min_share) + 1
    string_values = with_merge_group(
        df.select(*[F.col(column).cast("string") for column in columns])
    )
    merged_sketches = (
        string_values.unpivot("merge_group", list(columns), "column_name", "value")
        .groupBy("column_name", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    return (
        merged_sketches.select(
            "column_name",
            "rows",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")),
        )
        .where(
            F.col("item").isNotNull()
            & (F.col("count") >= F.col("rows") * min_share * 0.9)
        )
        .select(
            "column_name",
            F.col("item").alias("value"),
            F.col("count").alias("estimated_rows"),
        )
    )
