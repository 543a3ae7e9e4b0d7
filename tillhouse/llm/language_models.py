"""Text scoring with prediction by partial matching (PPM; Cleary and Witten, 1984) and a unigram baseline.

Both models split text on ASCII whitespace, lowercase A to Z and append an end-of-text marker. Both are stored as
DataFrames that grow with the corpus and are never collected or broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from tillhouse.llm.corpus import (
    shard_count,
    materialize_and_clean_shuffles,
    prepare_texts,
)
from tillhouse.llm.lookup import count_keys, sum_values
from tillhouse.llm.words import split_lowercase_words
from tillhouse.storage.workspace import release

SHARD_BYTES = 2**25
ALPHABET_SIZE = 256
# A context, its symbol and a sentinel bit that marks the context's length must fit into a signed 64-bit integer.
MAX_ORDER = 6

# Words never contain a line feed, so it can delimit both ends of a text.
_BOUNDARY_BYTE = b"\n"
_END_WORD = 0


@dataclass(frozen=True)
class PPMModel:
    """A pretrained byte-level PPM model with escape method D and full symbol exclusion.

    `trie` has one row per context of up to `order` bytes, keyed by `node`: a sentinel 1 bit followed by the context
    bytes. `counts` maps each symbol seen after the context to its count, and `total` is their sum. `excluded` is the
    total count of the same symbols in the parent context (one byte shorter), which is subtracted from the parent's
    total after an escape.
    """

    trie: DataFrame
    order: int

    @classmethod
    def train(cls, docs: DataFrame, order: int = 5) -> PPMModel:
        """Build the trie from context counts over all documents. An empty corpus gives a uniform byte distribution."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(
                f"The order lies between 0 and {MAX_ORDER}, not at {order}"
            )
        ngrams = _explode_depths(
            count_keys(prepare_texts(docs), partial(byte_grams, order=order)), order
        )
        edges = ngrams.groupBy(
            _context_node("depth").alias("node"),
            _context_node("depth - 1").alias("parent"),
            _symbol(),
        )
        edges = materialize_and_clean_shuffles(
            edges.agg(F.sum("count").alias("count")), "contexts"
        )
        parent_counts = edges.select(
            F.col("node").alias("parent"), "symbol", F.col("count").alias("in_parent")
        )
        edges_by_node = edges.join(parent_counts, ["parent", "symbol"], "left").groupBy(
            "node"
        )
        trie = edges_by_node.agg(
            F.map_from_entries(F.collect_list(F.struct("symbol", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("total"),
            F.sum("in_parent").alias("excluded"),
        )
        model = cls(materialize_and_clean_shuffles(trie, "trie"), order)
        release(edges)
        return model

    def with_log_probability(self, ngrams: DataFrame) -> DataFrame:
        """Add `score`, the log10 probability of the last byte of each `key` from `byte_grams`."""
        max_order_stats = self._visit(ngrams.withColumn("depth", F.lit(self.order)))
        matched = max_order_stats.where("count > 0").select(
            *ngrams.columns, F.expr("log10((count - 0.5D) / total) AS score")
        )
        return matched.unionByName(
            self._after_escapes(
                max_order_stats.where("count = 0").select(*ngrams.columns)
            )
        )

    def _after_escapes(self, ngrams: DataFrame) -> DataFrame:
        """Score by backing off to the longest context containing the symbol, excluding symbols seen in longer ones."""
        backoff_window = Window.partitionBy(*ngrams.columns).orderBy(F.desc("depth"))
        total = F.col("total") - F.lag("excluded", default=0).over(backoff_window)
        num_distinct = F.col("kinds") - F.lag("kinds", default=0).over(backoff_window)
        escape_probability = F.when(
            num_distinct > 0, num_distinct / 2 / total
        ).otherwise(1)
        probability = (
            F.when(F.lag("count", default=0).over(backoff_window) > 0, 1)
            .when(F.col("count") > 0, (F.col("count") - 0.5) / total)
            .when(F.col("depth") > 0, escape_probability)
            .otherwise(escape_probability / (ALPHABET_SIZE - F.col("kinds")))
        )
        backoff_steps = self._visit(_explode_depths(ngrams, self.order)).withColumn(
            "probability", probability
        )
        return backoff_steps.groupBy(*ngrams.columns).agg(
            F.sum(F.log10("probability")).alias("score")
        )

    def _visit(self, ngrams: DataFrame) -> DataFrame:
        """Look up trie statistics for each n-gram's `depth`-byte context, defaulting to zero for unseen contexts."""
        stat_cols = {
            "count": F.try_element_at("counts", _symbol()),
            "kinds": F.array_size(F.map_keys("counts")),
            "total": F.col("total"),
            "excluded": F.col("excluded"),
        }
        joined = ngrams.join(self.trie, _context_node("depth") == F.col("node"), "left")
        return joined.select(
            *ngrams.columns,
            *[F.zeroifnull(value).alias(name) for name, value in stat_cols.items()],
        )


@dataclass(frozen=True)
class UnigramModel:
    """A unigram word model with add-one smoothing. `counts` holds the `count` for each word hash `key`."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int

    @classmethod
    def train(cls, docs: DataFrame) -> UnigramModel:
        """Count the words and end-of-text markers in all documents."""
        counts = materialize_and_clean_shuffles(
            count_keys(prepare_texts(docs), word_tokens), "word-counts"
        )
        return cls(
            counts, *counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
        )

    def with_log_probability(self, tokens: DataFrame) -> DataFrame:
        """Add `base_score` (log10 probability) and `n_known` (1 if in vocabulary) for each `key` from `word_tokens`."""
        count = F.zeroifnull("count")
        return tokens.join(self.counts, "key", "left").select(
            *tokens.columns,
            (count > 0).cast("long").alias("n_known"),
            F.log10((count + 1) / (self.tokens + self.distinct_tokens + 1)).alias(
                "base_score"
            ),
        )


def score_texts(
    docs: DataFrame,
    model: PPMModel,
    baseline: UnigramModel | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the log10 probability (`score`) and code length (`bits`) of the text of each `doc_id`.

    `n_symbols` counts the bytes of the words joined by single spaces, plus the end-of-text marker. Passing a `baseline`
    adds `n_tokens`, `n_known` and `base_score`. Null or blank text is scored as the marker alone. In both training and
    scoring, rows with a null ID are dropped, rows are deduplicated by ID, and other columns are ignored.
    """
    texts = prepare_texts(docs)
    num_shards = max(
        shard_count(texts, shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    scores = sum_values(
        texts,
        num_shards,
        partial(byte_grams, order=model.order),
        model.with_log_probability,
    )
    scores = scores.withColumnRenamed("n_keys", "n_symbols").withColumn(
        "bits", -F.col("score") * math.log2(10)
    )
    if baseline is None:
        return scores
    base_scores = sum_values(
        texts, num_shards, word_tokens, baseline.with_log_probability
    )
    return scores.join(base_scores.withColumnRenamed("n_keys", "n_tokens"), "doc_id")


def byte_grams(texts: pa.Array, order: int) -> RaggedArray:
    """Pack each symbol of each text and its `order` preceding bytes into an integer whose low byte is the symbol."""
    lines = [
        b" ".join(text.lower().split()) + _BOUNDARY_BYTE
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    sizes = np.array([len(line) for line in lines], np.int64)
    buffer = (_BOUNDARY_BYTE * order).join([b"", *lines, bytes(8)])
    is_valid = np.ones(len(buffer) - 8, bool)
    is_valid[
        concat_ranges(
            np.append(np.cumsum(sizes + order), len(is_valid)) - order,
            np.full(len(sizes) + 1, order),
        )
    ] = False
    ngrams = np.ndarray(len(is_valid), ">u8", buffer, strides=(1,)) >> 8 * (7 - order)
    return RaggedArray(ngrams[is_valid], sizes_to_offsets(sizes))


def word_tokens(texts: pa.Array) -> RaggedArray:
    """Return each text's word hashes, followed by the end-of-text marker."""
    hashes = split_lowercase_words(texts).hashes()
    return RaggedArray(
        np.insert(hashes.values, hashes.bounds[1:], _END_WORD),
        sizes_to_offsets(hashes.sizes + 1),
    )


def _explode_depths(ngrams: DataFrame, order: int) -> DataFrame:
    return ngrams.withColumn("depth", F.explode(F.lit(list(range(order + 1)))))


def _symbol() -> Column:
    return F.expr("CAST(key & 255 AS smallint) AS symbol")


def _context_node(depth: str) -> Column:
    """Return the node ID for the last `depth` bytes of an n-gram's context, or null for the parent of the root."""
    sentinel_bit = f"shiftleft(1L, 8 * ({depth}))"
    return F.expr(
        f"IF({depth} >= 0, {sentinel_bit} | (shiftright(key, 8) & ({sentinel_bit} - 1)), NULL)"
    )
