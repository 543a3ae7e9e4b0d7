"""Calendars and gap filling for sparse daily time series."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from `start` to `end`."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The calendar ends on {self.end}, before its start on {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    def days(self) -> Column:
        """Return all dates in the calendar as an array."""
        return F.sequence(F.lit(self.start), F.lit(self.end))

    def months(self) -> Column:
        """Return the first day of every month that overlaps the calendar, as an array."""
        return F.sequence(
            F.lit(self.start.replace(day=1)),
            F.lit(self.end),
            F.expr("INTERVAL 1 MONTH"),
        )

    def contains(self, day: Column) -> Column:
        """Return whether `day` falls within the calendar."""
        return day.between(self.start, self.end)


def build_date_spine(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return one row per calendar day, in the column `date_day`."""
    return spark.range(1, numPartitions=1).select(
        F.explode(calendar.days()).alias("date_day")
    )


def densify(
    observations: DataFrame, series: DataFrame, period_col: str, periods: Column
) -> DataFrame:
    """Expand each row of `series` to all `periods` and left-join the observations.

    The columns of `series` form the series key. Observations for other series or periods are dropped, and multiple
    observations for the same series and period are all kept.
    """
    grid = series.select(F.explode(periods).alias(period_col), *series.columns)
    return grid.join(observations, grid.columns, "left")


def forward_fill(
    df: DataFrame, column: str, series_cols: Sequence[str], period_col: str
) -> DataFrame:
    """Fill each null with the last non-null value in its series, using the greatest if that period has several.

    Leading nulls are preserved. Intended for dense series, whose length is bounded by the calendar; for
    irregular events see `timeline.asof_join`.
    """
    running_window = (
        Window.partitionBy(*series_cols)
        .orderBy(period_col, F.asc_nulls_last(column))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(column, F.last(column, ignorenulls=True).over(running_window))
