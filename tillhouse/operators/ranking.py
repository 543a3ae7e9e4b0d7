"""Exact ranking without sorting a whole table or group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Log-scale bands are about 1.6% wide, so signed numbers of up to 38 digits fall into fewer than 12,000 bands.
_BANDS_PER_LOG_UNIT = 64


def get_top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1. Spark keeps only `k` per group and task before the shuffle."""
    return df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    ).where(F.col(rank_col) <= k)


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a quantile score from 1 to `levels` per measure, based on the fraction of rows with a strictly lower value.

    Measures must be non-null integers or decimals. Only each score's lower threshold is computed, so scoring the
    rows is a projection. `df` is read twice and should be materialized.
    """
    values = df.select(*[measure.alias(name) for name, measure in measures.items()])
    ranked = _count_rows_below(
        values.unpivot([], list(measures), "measure", "value"), "measure", "value"
    )
    score = F.expr(f"1 + ({levels} * below) DIV total").alias("score")
    thresholds = (
        ranked.groupBy("measure", score).agg(F.min("value").alias("value")).collect()
    )

    def build_score_column(name: str) -> Column:
        candidate_scores = [
            F.when(measures[name] >= row.value, row.score)
            for row in thresholds
            if row.measure == name
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return df.withColumns({name: build_score_column(name) for name in measures})


def with_row_number(
    df: DataFrame, group_col: str, value_col: str, tiebreak_col: str
) -> DataFrame:
    """Add each row's 1-based `position` in its group by ascending value. Only ties share a window partition."""
    tie_position = F.row_number().over(
        Window.partitionBy(group_col, value_col).orderBy(tiebreak_col)
    )
    ranked = df.join(
        _count_rows_below(df, group_col, value_col), [group_col, value_col]
    )
    return ranked.select(*df.columns, (F.col("below") + tie_position).alias("position"))


def _count_rows_below(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each distinct value per group, with the number of rows `below` it and the group's `total` row count."""
    band = (F.signum(value_col) * F.log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT).cast(
        "int"
    )
    counts = df.groupBy(group_col, value_col).count().withColumn("band", band)

    def count_preceding(partition_cols: Sequence[str], order: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order)
        ) - F.col("count")

    bands = (
        counts.groupBy(group_col, "band")
        .agg(F.sum("count").alias("count"))
        .select(
            group_col,
            "band",
            count_preceding([group_col], "band").alias("below_band"),
            F.sum("count").over(Window.partitionBy(group_col)).alias("total"),
        )
    )
    rows_below = F.col("below_band") + count_preceding([group_col, "band"], value_col)
    return counts.join(bands, [group_col, "band"]).select(
        group_col, value_col, rows_below.alias("below"), "total"
    )
