"""Discovery and batching of unprocessed input files.

Progress is tracked by file rather than by load timestamp, because a file may arrive after newer files or after others
from the same load. New files are first recorded as a numbered delivery, then processed in batches by load time.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.schemas import LOADED_AT
from tillhouse.sources.tables import read_files, get_table_path
from tillhouse.storage.files import Folder, list_files

BatchBoundariesFn = Callable[[DataFrame], Sequence[datetime]]


class Inbox:
    """Track the input files a job has discovered for a table, using manifests in `<output_dir>/deliveries/<table>`."""

    def __init__(
        self, spark: SparkSession, data_dir: str, table: str, output_dir: str
    ) -> None:
        self._spark = spark
        self._table = table
        self._path = get_table_path(spark, data_dir, table)
        self._record = Folder(spark, f"{output_dir}/deliveries/{table}")

    def deliveries(self, start_id: int) -> dict[int, DataFrame]:
        """Record new or modified files as a delivery, and return a DataFrame per delivery ID from `start_id` onward."""
        current_files = set(list_files(self._spark, [self._path]))
        manifests = {
            int(name.removesuffix(".json")): set(
                map(tuple, json.loads(self._record.read_text(name)))
            )
            for name in self._record.names()
        }
        if new_files := current_files.difference(*manifests.values()):
            delivery_id = max([start_id, *manifests]) + 1
            self._record.create_text(
                f"{delivery_id:010d}.json", json.dumps(sorted(new_files))
            )
            manifests[delivery_id] = new_files
        return {
            delivery_id: read_files(
                self._spark,
                self._path,
                self._table,
                sorted(file[0] for file in files & current_files),
            )
            for delivery_id, files in manifests.items()
            if delivery_id >= start_id and files & current_files
        }


def even_cuts(rows: DataFrame, batches: int) -> list[datetime]:
    """Return the boundaries that split the load timestamp range into `batches` equal intervals."""
    start, end = rows.agg(F.min(LOADED_AT), F.max(LOADED_AT)).first()
    return (
        [start + (end - start) * i / batches for i in range(1, batches)]
        if start
        else []
    )


def pending_batches(
    inbox: Inbox, position: list | None, get_boundaries: BatchBoundariesFn
) -> Iterator[tuple[DataFrame, list]]:
    """Yield each unprocessed batch after `position`, along with the position to commit for it.

    A position is a checkpoint made up of a delivery ID and a load-time watermark within that delivery.
    """
    last_delivery_id, watermark = position or (0, None)
    for delivery_id, rows in inbox.deliveries(last_delivery_id).items():
        for batch, next_watermark in split_by_load_time(
            rows,
            watermark if delivery_id == last_delivery_id else None,
            get_boundaries(rows),
        ):
            yield batch, [delivery_id, next_watermark]


def split_by_load_time(
    rows: DataFrame, watermark: str | None, boundaries: Sequence[datetime]
) -> Iterator[tuple[DataFrame, str]]:
    """Yield batches of rows loaded after `watermark`, oldest first, each with its maximum load timestamp.

    A new batch starts at each boundary. Batches are plain filters on the load timestamp, allowing predicate pushdown.
    """
    batch_no = sum(
        (
            (F.col(LOADED_AT) >= timestamp_ntz_literal(boundary)).cast("int")
            for boundary in boundaries
        ),
        F.lit(0),
    )
    batch_ends = (
        rows.where(_loaded_after(watermark))
        .groupBy(batch_no.alias("batch_no"))
        .agg(F.max(LOADED_AT))
    )
    for _, batch_end in sorted(batch_ends.collect()):
        next_watermark = batch_end.isoformat(timespec="microseconds")
        yield rows.where(
            _loaded_after(watermark) & ~_loaded_after(next_watermark)
        ), next_watermark
        watermark = next_watermark


def _loaded_after(loaded_at: str | None) -> Column:
    return (
        F.col(LOADED_AT) > timestamp_ntz_literal(datetime.fromisoformat(loaded_at))
        if loaded_at
        else F.lit(True)
    )
