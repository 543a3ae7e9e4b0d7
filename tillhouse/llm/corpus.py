"""Helpers for reading a corpus and processing its texts in size-bounded batches."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import setting
from tillhouse.storage.workspace import materialize

# Processing a chunk of this size stays in the CPU cache and uses at most tens of megabytes of memory.
CHUNK_BYTES = 2**19

Columns = Sequence[np.ndarray | pa.Array | list]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def clean_text(col_name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest `content_col` value for each key.

    Keys are nearly always unique, so check the key column for duplicates first to avoid shuffling the content.
    """
    df = df.where(F.col(key).isNotNull())
    if not df.groupBy(key).count().where("count > 1").count():
        return df
    max_row = F.max_by(
        "row", F.struct(f"row.{content_col}", F.col("row").cast("string"))
    ).alias("row")
    return (
        df.select(F.struct("*").alias("row"))
        .groupBy(f"row.{key}")
        .agg(max_row)
        .select("row.*")
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and cleaned `text`, with one row per id and no nulls."""
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), clean_text().alias("text"))
    )


def shard_count(texts: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed for about `shard_bytes` of text per shard."""
    return math.ceil(
        (texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1) / shard_bytes
    )


def hash_shard(key: str, num_shards: int) -> Column:
    """Return a `shard` column computed by hashing the key."""
    return F.pmod(F.xxhash64(key), F.lit(num_shards)).cast("int").alias("shard")


def group_by_shard(df: DataFrame, num_shards: int) -> GroupedData:
    """Group rows by `shard`. Shards are assigned to partitions round-robin, since hashing so few keys causes skew."""
    return df.repartitionById(
        min(num_shards, get_shuffle_partitions(df)), "shard"
    ).groupBy("shard")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_and_clean_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and remove its upstream shuffle files from the executors."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df, label)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    chunk_size: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of `chunk_size` bytes or list elements of `column`, plus at most one extra row."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        lengths = length_func(batch[column]).to_numpy().astype(np.int64) + 64
        chunk_starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // chunk_size, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch by casting columns to `schema` by position. Unsigned hashes are reinterpreted as signed."""

    def cast_column(
        column: np.ndarray | pa.Array | list, data_type: pa.DataType
    ) -> pa.Array:
        if isinstance(column, pa.Array):
            return column.cast(data_type)
        is_hash = isinstance(column, np.ndarray) and column.dtype == np.uint64
        return pa.array(column.view(np.int64) if is_hash else column, data_type)

    return pa.record_batch(
        [cast_column(*pair) for pair in zip(columns, schema.types, strict=True)], schema
    )


def map_texts(
    texts: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to chunks of rows sized by their `text` column, without a shuffle."""
    output_schema = arrow_schema(schema)
    return texts.mapInArrow(
        lambda batches: (
            to_record_batch(func(chunk), output_schema)
            for chunk in split_batches(batches)
        ),
        schema,
    )


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group as a single Arrow table. The caller must ensure that group sizes are bounded."""
    output_schema = arrow_schema(schema)
    return groups.applyInArrow(
        lambda group: pa.Table.from_batches(
            [to_record_batch(func(group), output_schema)]
        ),
        schema,
    )
