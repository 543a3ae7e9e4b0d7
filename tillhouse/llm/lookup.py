"""Count keys extracted from texts, and look them up in a table too large to broadcast.

A text has about as many keys as words or bytes, so individual occurrences are never shuffled. Each task pre-aggregates
its keys, and each shard of texts receives only the lookup rows for the keys it contains.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.corpus import (
    Columns,
    arrow_schema,
    group_by_shard,
    map_groups,
    split_batches,
    hash_shard,
    to_record_batch,
)

# Above this many buffered keys, a task merges its partial counts and flushes them if still over half the limit.
MAX_BUFFERED_KEYS = 2**21

KeyExtractor = Callable[[pa.Array], RaggedArray]
_Counts = tuple[np.ndarray, np.ndarray]


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return the `count` of each `key` across all texts."""
    schema = "key long, count long"
    pa_schema = arrow_schema(schema)
    counts = texts.select("text").mapInArrow(
        lambda batches: (
            to_record_batch(counts, pa_schema)
            for counts in _partial_counts(batches, extract_keys)
        ),
        schema,
    )
    return counts.groupBy("key").agg(F.sum("count").alias("count"))


def sum_values(
    texts: DataFrame,
    num_shards: int,
    extract_keys: KeyExtractor,
    lookup_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return `n_keys` and the sum of each lookup value over those keys for every `doc_id`.

    `lookup_values` must add one or more non-null numeric columns to every row of a `shard` and `key` DataFrame. Calls
    in one query with the same texts and shard count reuse a single shuffle of the texts.
    """
    sharded_texts = group_by_shard(
        texts.select("*", hash_shard("doc_id", num_shards)), num_shards
    )

    def get_distinct_keys(shard: pa.Table) -> Columns:
        keys, _ = _merge_counts(list(_partial_counts(shard.to_batches(), extract_keys)))
        return np.full(len(keys), shard["shard"][0].as_py()), keys

    lookup_df = lookup_values(
        map_groups(sharded_texts, get_distinct_keys, "shard int, key long")
    )
    values = lookup_df.drop("shard", "key")
    value_cols = values.columns
    schema = f"doc_id long, n_keys long, {values.schema.toNullable().toDDL()}"
    pa_schema = arrow_schema(schema)

    def sum_per_document(shard: pa.Table, lookup_table: pa.Table) -> pa.Table:
        index = pd.Index(lookup_table["key"].to_numpy())
        columns = [lookup_table[name].to_numpy() for name in value_cols]
        batches = []
        for batch in split_batches(shard.to_batches()):
            keys = extract_keys(batch["text"])
            row_indices = index.get_indexer(keys.values.view(np.int64))
            if (row_indices < 0).any():
                raise LookupError("A key was given no value")
            sums = [keys.sums(column[row_indices]) for column in columns]
            batches.append(
                to_record_batch([batch["doc_id"], keys.sizes, *sums], pa_schema)
            )
        return pa.Table.from_batches(batches, pa_schema)

    return sharded_texts.cogroup(group_by_shard(lookup_df, num_shards)).applyInArrow(
        sum_per_document, schema
    )


def _partial_counts(
    batches: Iterable[pa.RecordBatch], extract_keys: KeyExtractor
) -> Iterator[_Counts]:
    buffer: list[_Counts] = []
    for batch in split_batches(batches, 2**21):
        buffer.append(np.unique(extract_keys(batch["text"]).values, return_counts=True))
        if sum(len(keys) for keys, _ in buffer) > MAX_BUFFERED_KEYS:
            buffer = [_merge_counts(buffer)]
            if len(buffer[0][0]) > MAX_BUFFERED_KEYS // 2:
                yield buffer.pop()
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(partial_counts: list[_Counts]) -> _Counts:
    keys, counts = (
        np.concatenate(column) for column in zip(*partial_counts, strict=True)
    )
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    is_new_key = np.ones(len(keys), bool)
    is_new_key[1:] = keys[1:] != keys[:-1]
    return keys[is_new_key], np.add.reduceat(counts[order], np.flatnonzero(is_new_key))
