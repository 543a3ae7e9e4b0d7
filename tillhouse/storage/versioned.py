"""Versioned Parquet tables with atomic batch commits, so they stay readable if a job fails.

Overwriting a Parquet partition deletes it before its replacement is in place. Instead, each batch writes its changed
partitions to a new directory, then adds a small commit file that lists the active directories and records the source
position. A batch that fails before its commit file exists leaves the table unchanged.

    <path>/data/batch=7-1a2b3c4d/day=20250309/part-....parquet
    <path>/commits/0000000007.json

Concurrent writers are not supported. Files are never deleted; `superseded` lists what a retention job may remove.
"""

import json
from collections.abc import Callable, Collection
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import Period, period_key
from tillhouse.operators.keyset import key_set
from tillhouse.session import create_local_df
from tillhouse.storage.files import Folder

Position = int | str | list[int | str]

# A partition is compacted once this many batches have appended to it.
MAX_FOLDERS_PER_PARTITION = 48

_UNDATED_PARTITION = "undated"


class VersionedTable:
    """A table partitioned on `partition_expr` by day, by month or, for an integer `layout`, into that many hash buckets.

    An existing table keeps the layout it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: Column,
        layout: Period | int,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._commits = Folder(spark, f"{path}/commits")
        self._state = {
            "version": 0,
            "layout": layout,
            "position": None,
            "partitions": {},
        }
        if commit_files := self._commits.names():
            self._state = json.loads(self._commits.read_text(commit_files[-1]))
        if isinstance(layout := self._state["layout"], int):
            self._column = "bucket"
            partition_key = F.pmod(F.xxhash64(partition_expr), F.lit(layout))
        else:
            self._column = layout
            partition_key = period_key(partition_expr, layout)
        self._partition = F.coalesce(
            partition_key.cast("string"), F.lit(_UNDATED_PARTITION)
        )

    @property
    def exists(self) -> bool:
        """Whether any batch, even an empty one, has been committed."""
        return self._state["version"] > 0

    @property
    def position(self) -> Position | None:
        """The last committed source position, such as a micro-batch ID or snapshot timestamp."""
        return self._state["position"]

    def has_applied(self, position: Position | None) -> bool:
        """Return whether the batch at `position` has already been committed."""
        return (
            position is not None
            and self.position is not None
            and position <= self.position
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read committed rows from the given partitions, or from all partitions by default."""
        return self.scan(partitions).drop(self._column)

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like `read`, but include the integer `day`, `month` or `bucket` column to allow partition pruning."""
        partition_dirs = self._folders(
            self._state["partitions"] if partitions is None else partitions
        )
        if not partition_dirs:
            return create_local_df(
                self._spark, [], f"{self._schema}, {self._column} int"
            )
        reader = self._spark.read.schema(
            f"{self._schema}, batch string, {self._column} string"
        )
        df = reader.option("basePath", f"{self._path}/data").parquet(*partition_dirs)
        return df.drop("batch").withColumn(
            self._column, F.col(self._column).try_cast("int")
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values for `df`. There is at most one per day."""
        return {name for (name,) in df.select(self._partition).distinct().collect()}

    def commit(
        self,
        df: DataFrame,
        position: Position | None = None,
        replacing: Collection[str] = (),
    ) -> None:
        """Atomically append `df` and drop existing data in the `replacing` partitions. Skip replayed positions."""
        if self.has_applied(position):
            return
        version = self._state["version"] + 1
        column = self._column
        batch = f"batch={version}-{uuid4().hex[:8]}"
        batch_dir = f"{self._path}/data/{batch}"
        retained = {
            name: batches
            for name, batches in self._state["partitions"].items()
            if name not in replacing
        }
        partitions = {
            name: batches
            for name, batches in retained.items()
            if len(batches) < MAX_FOLDERS_PER_PARTITION
        }
        df = df.to(StructType.fromDDL(self._schema))
        if partitions_to_compact := retained.keys() - partitions.keys():
            df = df.unionByName(self.read(partitions_to_compact))
        df.withColumn(column, self._partition).hint(
            "rebalance", column
        ).write.partitionBy(column).parquet(batch_dir)

        for entry in Folder(self._spark, batch_dir).names():
            name = entry.removeprefix(f"{column}=")
            partitions[name] = [*partitions.get(name, []), batch]
        new_position = self.position if position is None else position
        state = self._state | {
            "version": version,
            "position": new_position,
            "partitions": partitions,
        }
        self._commits.create_text(f"{version:010d}.json", json.dumps(state))
        self._state = state

    def merge(
        self,
        keys_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        position: Position | None = None,
        candidate_partitions: Collection[str] | None = None,
    ) -> None:
        """Replace rows matching `keys_df` with `merge_fn(matched_df)`, which may insert, update or delete rows.

        Only partitions containing a match are rewritten. They are found by scanning the key columns, optionally
        limited to `candidate_partitions`. Key matching is null-safe.
        """
        if self.has_applied(position):
            return
        if not self._state["partitions"]:
            self.commit(merge_fn(self.read()), position)
            return
        with key_set(keys_df) as merge_keys:
            affected_partitions = self.partitions_of(
                merge_keys.pick(self.read(candidate_partitions))
            )
            target_df = self.read(affected_partitions)
            self.commit(
                merge_keys.omit(target_df).unionByName(
                    merge_fn(merge_keys.pick(target_df))
                ),
                position,
                affected_partitions,
            )

    def replace(
        self, keys_df: DataFrame, df: DataFrame, position: Position | None = None
    ) -> None:
        """Delete rows matching `keys_df` and insert `df`."""
        self.merge(keys_df, lambda _: df, position)

    def overwrite(self, df: DataFrame, position: Position | None = None) -> None:
        """Overwrite the entire table. `df` may be derived from the table itself."""
        self.commit(df, position, replacing=self._state["partitions"])

    def superseded(self) -> list[str]:
        """List unreferenced directories: replaced partitions and orphaned output from failed batches."""
        data_dir = f"{self._path}/data"
        active_dirs = set(self._folders(self._state["partitions"]))
        written_dirs = []
        for batch in Folder(self._spark, data_dir).names():
            # Skip batches with a higher version, as they may still be in progress.
            if (
                int(batch.removeprefix("batch=").split("-")[0])
                <= self._state["version"]
            ):
                written_dirs += [
                    f"{data_dir}/{batch}/{entry}"
                    for entry in Folder(self._spark, f"{data_dir}/{batch}").names()
                ]
        return [path for path in written_dirs if path not in active_dirs]

    def _folders(self, partitions: Collection[str]) -> list[str]:
        return [
            f"{self._path}/data/{batch}/{self._column}={name}"
            for name in sorted(partitions)
            for batch in self._state["partitions"].get(name, [])
        ]
