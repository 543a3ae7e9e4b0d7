"""Incremental web event fact table with one row per event ID, handling late-arriving and corrected events."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.incremental.loads import Inbox, pending_batches
from tillhouse.models import marts, staging
from tillhouse.operators.changes import get_latest_records
from tillhouse.schemas import LOADED_AT
from tillhouse.storage.versioned import VersionedTable

# Keep the most recently loaded record per event. The other columns break ties so results do not depend on row order.
_DEDUP_ORDER = (
    LOADED_AT,
    "event_at",
    "session_id",
    "customer_id",
    "event_type",
    "page_url",
)

# Stored alongside the fact columns so existing rows can be compared with later deliveries.
_DELIVERY_COLUMNS = ("customer_id", LOADED_AT)


class EventFact:
    """Event fact table partitioned by event date, with a quarantine table for raw rows missing an event ID."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        fact_schema = f"{marts.FCT_WEB_EVENTS_SCHEMA}, customer_id bigint, {LOADED_AT} timestamp_ntz"
        quarantine_schema = f"{schemas.get_ddl('web_events')}, source_file string"
        self.table = VersionedTable(
            spark, f"{output_dir}/fct_web_events", fact_schema, F.col("event_at"), "day"
        )
        self._quarantine = VersionedTable(
            spark,
            f"{output_dir}/events_without_id",
            quarantine_schema,
            F.col(LOADED_AT),
            "month",
        )

    def refresh(self, inbox: Inbox, batch_boundaries: Sequence[datetime] = ()) -> None:
        """Process all pending deliveries regardless of age, splitting them by load time at `batch_boundaries`."""
        for delivery_id, df in inbox.deliveries(self._quarantine.position or 0).items():
            # A file overwritten in place replaces the rows previously quarantined from it.
            with_source_file = df.withColumn(
                "source_file", F.col("_metadata.file_path")
            )
            self._quarantine.replace(
                with_source_file.select("source_file"),
                with_source_file.where(F.isnull("event_id")),
                delivery_id,
            )
        for batch, position in pending_batches(
            inbox, self.table.position, lambda _: batch_boundaries
        ):
            self._upsert(batch.where(F.isnotnull("event_id")), position)

    def read(self) -> DataFrame:
        """Read the fact table. Filters on `event_date_key` benefit from partition pruning."""
        return (
            self.table.scan()
            .withColumn("event_date_key", F.col("day"))
            .drop("day", *_DELIVERY_COLUMNS)
        )

    def quarantined(self) -> DataFrame:
        """Return the raw rows quarantined for a missing event ID."""
        return self._quarantine.read().drop("source_file")

    def _upsert(self, batch: DataFrame, position: list) -> None:
        incoming = marts.fct_web_events(
            staging.web_events(batch, [LOADED_AT]), _DELIVERY_COLUMNS
        )
        self.table.merge(
            incoming.select("event_id"),
            lambda existing: get_latest_records(
                existing.unionByName(incoming), ["event_id"], _DEDUP_ORDER
            ),
            position,
        )
