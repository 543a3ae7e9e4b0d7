"""Anomaly detection on daily row counts, to catch bad loads that still pass freshness and row-level checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.combine import union_all
from tillhouse.operators.timeseries import Calendar, densify
from tillhouse.session import create_local_df

WARMUP_DAYS = 28
_WEEKDAY_WEEKS, _SPREAD_DAYS = 12, 56
# Scale factor from median absolute deviation to standard deviation; outlier threshold from Iglewicz and Hoaglin (1993).
_MAD_SCALE, _UNUSUAL_DEVIATIONS = 1.4826, 3.5


def compute_daily_volumes(
    sources: Mapping[str, DataFrame], calendar: Calendar
) -> DataFrame:
    """Compute `row_count` per `table_name` and calendar `date_day`. Each source needs `date_day` and `rows` columns."""
    all_sources = union_all(
        df.withColumn("table_name", F.lit(name)) for name, df in sources.items()
    )
    counts = all_sources.groupBy("table_name", "date_day").agg(
        F.sum("rows").alias("row_count")
    )
    table_names = create_local_df(
        counts.sparkSession, [(name,) for name in sources], "table_name string"
    )
    dense_counts = densify(counts, table_names, "date_day", calendar.days())
    return dense_counts.select(
        "table_name", "date_day", F.zeroifnull("row_count").alias("row_count")
    )


def detect_volume_anomalies(volumes: DataFrame) -> DataFrame:
    """Add `expected_count` and a `verdict` of low, high or normal, based on prior days only and null during warm-up.

    The expected count is the trailing four-week median times a weekday factor. Deviations are computed after a
    variance-stabilizing Anscombe transform and compared with the larger of the Poisson noise and the spread of recent
    deviations. Using medians prevents one outlier from masking the next.
    """
    daily_window = Window.partitionBy("table_name").orderBy("date_day")
    weekday_window = Window.partitionBy("table_name", F.weekday("date_day")).orderBy(
        "date_day"
    )
    count = F.col("row_count")
    level = F.col("level")
    deviation = F.col("deviation")
    weekday_factor = F.percentile((count + 1) / (level + 1), 0.5).over(
        weekday_window.rowsBetween(-_WEEKDAY_WEEKS, -1)
    )
    robust_stddev = _MAD_SCALE * F.percentile(F.abs(deviation), 0.5).over(
        daily_window.rowsBetween(-_SPREAD_DAYS, -1)
    )
    threshold = _UNUSUAL_DEVIATIONS * F.greatest(robust_stddev, F.lit(1))
    verdict = (
        F.when(deviation < -threshold, "low")
        .when(deviation > threshold, "high")
        .otherwise("normal")
    )
    is_past_warmup = F.row_number().over(daily_window) > WARMUP_DAYS
    return (
        volumes.withColumn(
            "level",
            F.percentile(count, 0.5).over(daily_window.rowsBetween(-WARMUP_DAYS, -1)),
        )
        .withColumn("expected", level * F.coalesce(weekday_factor, F.lit(1)))
        .withColumn(
            "deviation", 2 * (F.sqrt(count + 3 / 8) - F.sqrt(F.col("expected") + 3 / 8))
        )
        .select(
            *volumes.columns,
            F.when(is_past_warmup, F.col("expected")).alias("expected_count"),
            F.when(is_past_warmup, verdict).alias("verdict"),
        )
    )
