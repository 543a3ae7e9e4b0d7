"""Source freshness checks and metrics for late-arriving events."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal, seconds_since_year_zero
from tillhouse.operators.combine import union_all
from tillhouse.schemas import LOADED_AT, RAW_TABLES

WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=48)


def check_freshness(
    raw_tables: Mapping[str, DataFrame],
    as_of: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the age and status of each raw table's latest load at `as_of` (UTC). Empty tables get status `error`."""
    latest_loads = union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.lit(RAW_TABLES[name]).alias("source_name"),
            F.max(F.col(LOADED_AT).cast("timestamp_ntz")).alias("max_loaded_at"),
        )
        for name, df in raw_tables.items()
    )
    age_seconds = (timestamp_ntz_literal(as_of) - F.col("max_loaded_at")).cast("bigint")
    status = (
        F.when(age_seconds <= warn_after.total_seconds(), "pass")
        .when(age_seconds <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    return latest_loads.withColumns({"age_seconds": age_seconds, "status": status})


def compute_event_lateness(events: DataFrame) -> DataFrame:
    """Summarize the lag from event time to load time per event date. Events without a timestamp have a null date."""
    lag_seconds = F.col("lag")
    return (
        events.withColumn(
            "lag",
            seconds_since_year_zero(F.col(LOADED_AT))
            - seconds_since_year_zero(F.col("event_at")),
        )
        .groupBy(F.col("event_at").cast("date").alias("event_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(lag_seconds < 0).alias("early_count"),
            F.count_if(lag_seconds > 2 * 3600).alias("late_2h_count"),
            F.count_if(lag_seconds > 24 * 3600).alias("late_24h_count"),
            F.max(lag_seconds).alias("max_lag_seconds"),
            F.max(LOADED_AT).alias("last_loaded_at"),
        )
    )
