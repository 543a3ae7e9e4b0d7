"""Streaming sinks for the raw clickstream: event fact table, deduplication, hourly traffic and validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.defaults import EVENT_TYPES
from tillhouse.functions.dates import Period, hour_start
from tillhouse.models import marts, staging
from tillhouse.models.intermediate import filter_valid_events
from tillhouse.operators.combine import broadcast_if_small, join_on_nullable_key
from tillhouse.schemas import LOADED_AT
from tillhouse.session import cached
from tillhouse.streaming.feed import StreamSink, TableSink
from tillhouse.streaming.totals import add_to_totals

_STAGED_EVENTS_SCHEMA = "event_id bigint, session_id string, customer_id bigint, event_type string, page_url string, event_at timestamp_ntz"


class EventFactSink(StreamSink):
    """Appends every incoming event to the web event fact table, partitioned by event date.

    Spark's built-in file sink provides the exactly-once guarantee.
    """

    def result(self) -> DataFrame:
        schema = StructType.fromDDL(marts.FCT_WEB_EVENTS_SCHEMA)
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/fct_web_events")
            .select(*schema.names)
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        # Rebalance so that a low-volume day is written as one file and a skewed day is split across tasks.
        writer = (
            marts.fct_web_events(staging.web_events(stream))
            .hint("rebalance", "event_date_key")
            .writeStream
        )
        return (
            writer.format("parquet")
            .partitionBy("event_date_key")
            .option("path", f"{self.folder}/fct_web_events")
        )


class DeduplicatedEventSink(TableSink):
    """Deduplicates staged events across batches, no matter how late a duplicate arrives.

    Duplicates share an event time, so a batch is compared only with the partitions for its own dates. A semi join
    on row hashes narrows those to the few rows that need a full comparison, without shuffling the partitions.
    """

    def __init__(
        self, spark: SparkSession, output_path: str, period: Period = "day"
    ) -> None:
        super().__init__(spark, output_path, period)
        self._events = self._table(
            "distinct_events", _STAGED_EVENTS_SCHEMA, F.col("event_at")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = staging.web_events(batch).distinct()
        if not self._events.exists:
            self._events.commit(incoming, batch_id)
            return
        with cached(incoming):
            row_hash = F.xxhash64(*incoming.columns)
            incoming_hashes = broadcast_if_small(
                incoming.select(row_hash.alias("fingerprint"))
            )
            existing = self._events.read(self._events.partitions_of(incoming))
            candidate_duplicates = existing.join(
                incoming_hashes, row_hash == F.col("fingerprint"), "left_semi"
            )
            self._events.commit(incoming.subtract(candidate_duplicates), batch_id)

    def result(self) -> DataFrame:
        return self._events.read()


class HourlyTrafficSink(TableSink):
    """Counts events per hour and type. State grows by one row per hour and type, regardless of event volume."""

    def __init__(self, spark: SparkSession, output_path: str) -> None:
        super().__init__(spark, output_path, "month")
        schema = "hour_start timestamp_ntz, event_type string, event_count bigint, anonymous_count bigint"
        self._counts = self._table("hourly_traffic", schema, F.col("hour_start"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as updated_counts:
            # Spark commits aggregation state only if the batch is consumed, so force an action even on a replay.
            updated_counts.count()
            self._counts.replace(
                updated_counts.select("hour_start", "event_type"),
                updated_counts,
                batch_id,
            )

    def result(self) -> DataFrame:
        return self._counts.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return super()._writer(
            filter_valid_events(staging.web_events(stream))
            .groupBy(hour_start(F.col("event_at")).alias("hour_start"), "event_type")
            .agg(
                F.count("*").alias("event_count"),
                F.count_if(F.col("customer_id").isNull()).alias("anonymous_count"),
            )
        )


class ValidationSink(TableSink):
    """Writes valid events to `clean` and raw invalid events to `quarantine`, and counts rows per validation result."""

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        customers: DataFrame,
        period: Period = "day",
    ) -> None:
        super().__init__(spark, output_path, period)
        self._known = customers.select("customer_id")
        self.clean = self._table(
            "clean_events", _STAGED_EVENTS_SCHEMA, F.col("event_at")
        )
        self.quarantine = self._table(
            "quarantine",
            f"{schemas.get_ddl('web_events')}, verdict string",
            F.col(LOADED_AT),
        )
        self._counts = self._table(
            "verdicts",
            "load_date date, verdict string, row_count bigint",
            F.col("load_date"),
            "month",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        events = staging.web_events(
            batch.withColumn("raw", F.struct("*")), keep=["raw"]
        )
        with cached(events), cached(
            self._unknown_customers(events)
        ) as unknown_customers:
            validated = self._judge(events, unknown_customers)
            is_valid = F.col("verdict") == "ok"
            self.clean.commit(validated.where(is_valid), batch_id)
            self.quarantine.commit(
                validated.where(~is_valid).select("raw.*", "verdict"), batch_id
            )
            load_date = F.col(f"raw.{LOADED_AT}").cast("date").alias("load_date")
            deltas = validated.select(load_date, "verdict", F.lit(1).alias("row_count"))
            add_to_totals(self._counts, deltas, ["load_date", "verdict"], batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _unknown_customers(self, events: DataFrame) -> DataFrame:
        """Return customer IDs missing from the customer table, deduplicating before the join to avoid skew."""
        customer_ids = events.select("customer_id").dropna().distinct()
        return customer_ids.join(self._known, "customer_id", "left_anti").withColumn(
            "is_unknown", F.lit(True)
        )

    def _judge(self, events: DataFrame, unknown_customers: DataFrame) -> DataFrame:
        event_type = F.col("event_type")
        validation_result = (
            F.when(F.col("event_id").isNull(), "missing_id")
            .when(F.col("event_at").isNull(), "bad_time")
            .when(event_type.isNull() | ~event_type.isin(*EVENT_TYPES), "bad_type")
            .when(F.col("is_unknown"), "unknown_customer")
            .otherwise("ok")
        )
        flagged = join_on_nullable_key(
            events,
            broadcast_if_small(unknown_customers),
            "customer_id",
            spread_by=["raw"],
        )
        return flagged.withColumn("verdict", validation_result)
