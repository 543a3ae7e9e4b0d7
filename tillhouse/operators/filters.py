"""Filters for columns that are expensive to compute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where a parsed column is null, parsing each value only once.

    Predicate pushdown would move a filter below the projection and parse every value twice. `explode` also drops
    null rows, so it is used instead.
    """
    return df.withColumn(
        column, F.explode(F.when(F.col(column).isNotNull(), F.array(column)))
    )
