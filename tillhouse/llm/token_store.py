"""ORC storage for tokenized documents, supporting parallel stripe scans and point lookups by training readers.

Each file holds one range of document ids in ascending order. Token ids are an integer list column, which ORC
run-length encodes. Stripe and row group statistics let range filters on `doc_id` skip data, and a Bloom filter per
row group does the same for point lookups.
"""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import Columns, map_texts, prepare_texts
from tillhouse.llm.tokens import Encoder
from tillhouse.session import create_local_df

SCHEMA = "doc_id long, n_tokens long, ids array<int>"
STRIPE_BYTES = 2**25
# ORC's minimum row index stride. Documents are large rows, so a finer index is worth the overhead.
ROW_GROUP_DOCUMENTS = 1_000


def write_tokens(
    docs: DataFrame, encoder: Encoder, path: str, stripe_bytes: int = STRIPE_BYTES
) -> None:
    """Tokenize documents and write them to a new directory.

    Files are numbered in `doc_id` order and sized like Spark's shuffle partitions. A null or empty text is encoded as
    just the end-of-document token. Rows without an id are dropped, rows are deduplicated by id, and other columns are
    ignored. Empty input produces a readable, empty store.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        token_ids = encoder.encode(batch["text"])
        return batch["doc_id"], token_ids.sizes, token_ids.to_arrow()

    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.encoding.strategy": "COMPRESSION",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROW_GROUP_DOCUMENTS,
        "orc.create.index": True,
        "orc.row.index.stride": ROW_GROUP_DOCUMENTS,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    sorted_docs = (
        prepare_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    map_texts(sorted_docs, encode_batch, SCHEMA).write.options(**options).orc(path)


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read `doc_id`, `n_tokens` and `ids` from the store, optionally filtered to `doc_ids`."""
    df = spark.read.schema(SCHEMA).orc(path)
    return df if doc_ids is None else df.where(F.col("doc_id").isin(list(doc_ids)))


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Return each `doc_id` with its global token offset as `start`, without reading the `ids` column.

    Running totals are computed per file, and only one total per file is collected to the driver.
    """
    token_counts = read_tokens(spark, path).select(
        "doc_id", "n_tokens", F.col("_metadata.file_name").alias("file")
    )
    file_stats = (
        token_counts.groupBy("file")
        .agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("tokens"))
        .collect()
    )
    file_stats.sort(key=lambda row: row.first_id)
    file_offsets = accumulate((row.tokens for row in file_stats), initial=0)
    file_starts = create_local_df(
        spark,
        zip((row.file for row in file_stats), file_offsets),
        "file string, file_start long",
    )
    offset_in_file = F.sum("n_tokens").over(
        Window.partitionBy("file").orderBy("doc_id")
    ) - F.col("n_tokens")
    return token_counts.join(file_starts, "file").select(
        "doc_id", (F.col("file_start") + offset_in_file).alias("start")
    )
