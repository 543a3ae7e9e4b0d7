"""Base classes for streaming sinks."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.functions.dates import Period
from tillhouse.session import setting
from tillhouse.storage.files import Folder
from tillhouse.storage.versioned import VersionedTable

# Batch ID for a table's initial load, which precedes the stream's first batch.
BEFORE_FIRST_BATCH = -1

_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"


class StreamSink(ABC):
    """Writes a stream to an output directory, which also holds the stream's checkpoint."""

    def __init__(self, spark: SparkSession, output_path: str) -> None:
        self.spark = spark
        self.folder = output_path

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start and return a streaming query that triggers every `interval` until stopped."""
        return self._start(self._writer(stream).trigger(processingTime=interval))

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        query = self._start(self._writer(stream).trigger(availableNow=True))
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer for the stream."""

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")


class TableSink(StreamSink):
    """Writes each micro-batch to versioned tables using `foreachBatch`."""

    def __init__(
        self, spark: SparkSession, output_path: str, period: Period = "day"
    ) -> None:
        super().__init__(spark, output_path)
        self.period = period
        self._tables: list[VersionedTable] = []

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, even after a partial failure."""

    def _table(
        self, name: str, schema: str, date_col: Column, period: Period | None = None
    ) -> VersionedTable:
        table = VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, date_col, period or self.period
        )
        self._tables.append(table)
        return table

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        # A new checkpoint restarts batch IDs at 0, so the tables would mistake new batches for replays.
        has_batches = any(table.has_applied(0) for table in self._tables)
        if has_batches and not Folder(self.spark, self.folder).has("checkpoint"):
            raise RuntimeError(
                f"{self.folder} has tables but no checkpoint; restore it or start in a new folder"
            )
        return stream.writeStream.outputMode("update").foreachBatch(
            self._apply_adaptively
        )

    def _apply_adaptively(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch using the caller's adaptive query execution (AQE) setting.

        Spark disables AQE for stateful streams, which makes every task write a file for every day. The stateful
        operators are already planned at this point, so it is safe to restore the setting for downstream work.
        """
        with setting(
            batch.sparkSession,
            _AQE_ENABLED_SETTING,
            self.spark.conf.get(_AQE_ENABLED_SETTING),
        ):
            self.apply(batch, batch_id)
