"""Detect repeated passages with relative Lempel-Ziv parsing, using the corpus as its own reference.

Each text is represented as a sequence of sliding windows of `min_words` words. A one-window factor therefore has
exactly the minimum length, and parsing resumes at the window that overlaps the previous factor's end, so no repeat is
missed at a factor boundary.

1. Each window has an anchor (minimizer): the minimum hash of its short n-grams. Consecutive windows with the same
   anchor form a block. Equal windows have equal anchors, so a block with a unique anchor is literal and is pruned.
2. Blocks are deduplicated within each batch: the first is added to the reference and each duplicate becomes a single
   factor. This resolves most copies of a very common passage before any block is shuffled.
3. The reference is sharded and indexed by anchor. Each block is factorized greedily against every earlier block that
   could match it.
4. Skewed anchors are salted across several shards. A window remains a literal at most once per shard, and an
   aggregation over those literals finds the cross-shard matches.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    is_in,
    factorize,
    concat_ranges,
)
from tillhouse.llm.corpus import (
    Columns,
    group_by_shard,
    clean_text,
    map_groups,
    map_texts,
    deduplicate_by_key,
    hash_shard,
    get_shuffle_partitions,
    materialize_and_clean_shuffles,
    prepare_texts,
)
from tillhouse.llm.words import hash_phrases, get_ngram_starts, split_words
from tillhouse.operators.combine import join_skewed_to_aggregate, union_all
from tillhouse.storage.workspace import release

SKEW_THRESHOLD_BLOCKS = 2_000
SHARD_BLOCKS = 50_000

_FACTOR_SCHEMA = (
    "doc_id long, start long, length long, source_id long, source_start long"
)
_BLOCK_SCHEMA = f"{_FACTOR_SCHEMA}, is_copy boolean, anchor long, windows array<long>"
_PHRASE_SCHEMA = f"{_FACTOR_SCHEMA}, literal long"
_SPAN_TYPE = "struct<start: long, length: long>"


class _Windows(NamedTuple):
    """All windows in a batch: each one's row index, word offset, hash, anchor and whether it starts a block."""

    rows: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    anchors: np.ndarray
    opens: np.ndarray


def remove_repeats(
    docs: DataFrame,
    min_words: int = 50,
    keep_first: bool = False,
    skew_threshold: int = SKEW_THRESHOLD_BLOCKS,
) -> DataFrame:
    """Remove every span of `min_words` words that also occurs elsewhere, within or across documents.

    With `keep_first`, the occurrence with the lowest id and position is kept. Returns each document's `doc_id`,
    remaining `text`, original `n_words`, `n_removed` and the removed `spans`, measured in words. Words are split on
    ASCII whitespace and compared exactly. Remaining text keeps its spacing, and null texts become empty strings. Rows
    with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    texts = prepare_texts(docs)
    with_spans = texts.join(
        _find_repeat_spans(texts, min_words, keep_first, skew_threshold),
        "doc_id",
        "left",
    )
    return map_texts(
        with_spans,
        _remove_spans,
        f"doc_id long, text string, n_words long, n_removed long, spans array<{_SPAN_TYPE}>",
    )


def remove_repeats_in_place(
    docs: DataFrame, min_words: int = 50, keep_first: bool = False
) -> DataFrame:
    """Like `remove_repeats`, but return the input columns and drop documents whose words were all removed.

    Null texts remain null.
    """
    docs = deduplicate_by_key(docs)
    # Pack the input columns into a struct to avoid name collisions. Its `text` field is only a not-null flag.
    passthrough = F.struct(
        *[
            F.isnotnull(name).alias(name) if name == "text" else f"`{name}`"
            for name in docs.columns
        ]
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        clean_text().alias("text"),
        passthrough.alias("rest"),
    )
    with_spans = texts.join(
        _find_repeat_spans(
            texts.select("doc_id", "text"), min_words, keep_first, SKEW_THRESHOLD_BLOCKS
        ),
        "doc_id",
        "left",
    )

    def remove_batch_spans(batch: pa.RecordBatch) -> Columns:
        _, cleaned_texts, n_words, n_removed, _ = _remove_spans(batch)
        return cleaned_texts, (n_removed == 0) | (n_removed < n_words), batch["rest"]

    cleaned = map_texts(
        with_spans,
        remove_batch_spans,
        f"text string, stays boolean, {texts.select('rest').schema.toDDL()}",
    )
    restored = F.col("rest").withField(
        "text", F.when(F.col("rest.text"), F.col("text"))
    )
    return cleaned.where("stays").select(restored.alias("row")).select("row.*")


def find_long_factors(
    docs: DataFrame, min_words: int = 50, skew_threshold: int = SKEW_THRESHOLD_BLOCKS
) -> DataFrame:
    """Return the Lempel-Ziv factors of at least `min_words` words.

    In each factor, the `length` words at `doc_id` and `start` repeat an earlier passage at `source_id` and
    `source_start`. A long repeat is a chain of overlapping factors. The factors and their sources may depend on input
    partitioning, but the words they cover do not. Nulls and duplicate ids are handled as in `remove_repeats`.
    """
    return _compute_factors(prepare_texts(docs), min_words, skew_threshold)


def _find_repeat_spans(
    texts: DataFrame, min_words: int, keep_first: bool, skew_threshold: int
) -> DataFrame:
    """Return `start` and `length` arrays for each document with repeated spans. Spans may overlap."""
    factors = _compute_factors(texts, min_words, skew_threshold)
    spans = factors.select("doc_id", "start", "length")
    if not keep_first:
        spans = spans.union(
            factors.groupBy("source_id", "source_start").agg(F.max("length"))
        )
    spans = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length")).alias("spans")
    )
    return spans.select("doc_id", "spans.start", "spans.length")


def _compute_factors(
    texts: DataFrame, min_words: int, skew_threshold: int
) -> DataFrame:
    if min_words < 1:
        raise ValueError("A repeat has at least one word")
    index = materialize_and_clean_shuffles(
        map_texts(
            texts, partial(_index_anchors, width=min_words), "anchor long, doc_id long"
        ),
        "anchors",
    )
    repeated = join_skewed_to_aggregate(
        index, index.groupBy("anchor").count().where("count > 1"), "anchor", "left_semi"
    )
    anchors_by_doc = materialize_and_clean_shuffles(
        repeated.groupBy("doc_id").agg(F.collect_list("anchor").alias("repeated")),
        "repeated-anchors",
    )
    release(index)

    blocks = materialize_and_clean_shuffles(
        map_texts(
            texts.join(anchors_by_doc, "doc_id"),
            partial(_extract_blocks, width=min_words),
            _BLOCK_SCHEMA,
        ),
        "blocks",
    )
    reference = _shard_blocks(blocks.where("NOT is_copy"), skew_threshold)
    phrases = materialize_and_clean_shuffles(
        map_groups(
            reference, partial(_factorize_shard, width=min_words), _PHRASE_SCHEMA
        ),
        "phrases",
    )

    batch_factors = blocks.where("is_copy").drop("is_copy", "anchor", "windows")
    shard_factors = phrases.where("literal IS NULL").drop("literal")
    factors = materialize_and_clean_shuffles(
        union_all([batch_factors, shard_factors, _match_literals(phrases)]), "factors"
    )
    release(anchors_by_doc, blocks, phrases)
    return factors


def _shard_blocks(blocks: DataFrame, skew_threshold: int) -> GroupedData:
    """Shard blocks by anchor, salting skewed anchors into groups of up to roughly `skew_threshold` blocks."""
    salt_counts = blocks.groupBy("anchor").agg(
        F.ceil(F.count("*") / skew_threshold).alias("parts")
    )
    salted_key = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id", "start"), "parts"))
    salted = join_skewed_to_aggregate(
        blocks, salt_counts.where("parts > 1"), "anchor", "left"
    ).withColumn("part", salted_key)
    num_shards = max(
        math.ceil(blocks.count() / SHARD_BLOCKS), get_shuffle_partitions(blocks)
    )
    is_split = F.isnotnull("parts").alias("is_split")
    return group_by_shard(
        salted.select(
            "doc_id", "start", "windows", is_split, hash_shard("part", num_shards)
        ),
        num_shards,
    )


def _match_literals(phrases: DataFrame) -> DataFrame:
    """Return a one-window factor for each literal that occurs at an earlier position in another shard."""
    literals = phrases.where("literal IS NOT NULL").select(
        "literal", "doc_id", "start", "length"
    )
    position = F.struct(
        F.col("doc_id").alias("source_id"), F.col("start").alias("source_start")
    )
    first_occurrences = (
        literals.groupBy("literal")
        .agg(F.min(position).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = join_skewed_to_aggregate(literals, first_occurrences, "literal").where(
        position > F.col("first")
    )
    return duplicates.select("doc_id", "start", "length", "first.*")


def _build_windows(texts: pa.Array, width: int) -> _Windows:
    words = split_words(texts).hashes()
    windows = get_ngram_starts(words, width)
    ngram_size = math.ceil(width / 3)
    ngram_starts = np.arange(max(len(words.values) - ngram_size + 1, 0))
    ngram_hashes = hash_phrases(words.values, ngram_starts, ngram_starts + ngram_size)
    anchors = _sliding_minimum(ngram_hashes, width - ngram_size + 1)[windows.values]

    starts = windows.values - words.bounds[windows.owners]
    is_block_start = starts == 0
    # A block also ends when its anchor leaves the window, so that periodic text repeats the anchor across blocks.
    is_block_start[1:] |= (anchors[1:] != anchors[:-1]) | (
        ngram_hashes[windows.values[:-1]] == anchors[:-1]
    )
    hashes = hash_phrases(words.values, windows.values, windows.values + width)
    return _Windows(windows.owners, starts, hashes, anchors, is_block_start)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _index_anchors(batch: pa.RecordBatch, width: int) -> Columns:
    windows = _build_windows(batch["text"], width)
    return (
        windows.anchors[windows.opens],
        batch["doc_id"].to_numpy()[windows.rows[windows.opens]],
    )


def _extract_blocks(batch: pa.RecordBatch, width: int) -> Columns:
    """Extract blocks with repeated anchors. In-batch duplicates reference the first occurrence and have no windows."""
    batch = batch.sort_by("doc_id")
    windows = _build_windows(batch["text"], width)
    is_repeated = is_in(
        windows.anchors,
        RaggedArray.from_arrow(batch["repeated"]).values.view(np.uint64),
    )
    rows, starts, hashes, anchors, is_block_start = (
        column[is_repeated] for column in windows
    )
    blocks = RaggedArray(hashes, np.append(np.flatnonzero(is_block_start), len(hashes)))
    ids = batch["doc_id"].to_numpy()[rows[is_block_start]]
    starts = starts[is_block_start]

    codes, first_indices = factorize(
        hash_phrases(hashes, blocks.bounds[:-1], blocks.bounds[1:])
    )
    sources = first_indices[codes]
    is_copy = sources < np.arange(len(blocks))
    block_windows = blocks.where(~is_copy[blocks.owners]).to_arrow()
    return (
        ids,
        starts,
        blocks.sizes + width - 1,
        ids[sources],
        starts[sources],
        is_copy,
        anchors[is_block_start],
        block_windows,
    )


def _factorize_shard(shard: pa.Table, width: int) -> Columns:
    """Greedily factorize each block in a shard from left to right, using the longest match in earlier blocks.

    Unmatched windows of salted anchors are also returned, with their hash as `literal`.
    """
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    blocks = RaggedArray.from_arrow(shard["windows"])
    sources, match_lengths = _find_longest_matches(blocks)
    steps = np.maximum(match_lengths, 1)
    should_emit = (match_lengths > 0) | shard["is_split"].to_numpy()[blocks.owners]
    phrase_starts = np.flatnonzero(_find_phrase_starts(blocks, steps) & should_emit)

    ids = shard["doc_id"].to_numpy()[blocks.owners]
    starts = concat_ranges(shard["start"].to_numpy(), blocks.sizes)
    literals = pa.array(
        blocks.values[phrase_starts], mask=match_lengths[phrase_starts] > 0
    )
    return (
        ids[phrase_starts],
        starts[phrase_starts],
        steps[phrase_starts] + width - 1,
        ids[sources[phrase_starts]],
        starts[sources[phrase_starts]],
        literals,
    )


def _find_longest_matches(blocks: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the source index and length, in windows, of the longest earlier match starting at each window.

    Equal runs share an integer code. Each iteration extends the runs that still have a duplicate by one window.
    """
    num_windows = len(blocks.values)
    ends = blocks.bounds[1:][blocks.owners]
    symbols, first_indices = factorize(blocks.values)
    sources = np.arange(num_windows)
    lengths = np.zeros(num_windows, np.int64)
    run_starts = np.arange(num_windows)
    codes = symbols
    length = 1
    while len(run_starts):
        earliest = run_starts[first_indices[codes]]
        is_copy = earliest < run_starts
        sources[run_starts[is_copy]], lengths[run_starts[is_copy]] = (
            earliest[is_copy],
            length,
        )
        can_extend = (np.bincount(codes)[codes] > 1) & (
            run_starts + length < ends[run_starts]
        )
        run_starts = run_starts[can_extend]
        codes, first_indices = factorize(
            codes[can_extend].astype(np.int64) * num_windows
            + symbols[run_starts + length]
        )
        length += 1
    return sources, lengths


def _find_phrase_starts(blocks: RaggedArray, steps: np.ndarray) -> np.ndarray:
    """Return a mask of the windows that start a phrase, advancing by `steps` from the start of each block."""
    is_phrase_start = np.zeros(len(steps), bool)
    positions = blocks.bounds[:-1]
    ends = blocks.bounds[1:]
    while len(positions):
        is_phrase_start[positions] = True
        positions = positions + steps[positions]
        positions, ends = positions[positions < ends], ends[positions < ends]
    return is_phrase_start


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    """Merge each text's overlapping spans, then remove their words and trailing whitespace."""
    words = split_words(batch["text"])
    relative_starts = RaggedArray.from_arrow(batch["start"])
    starts = relative_starts.values + words.bounds[relative_starts.owners]
    order = np.argsort(starts)
    rows = relative_starts.owners[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(
        starts + RaggedArray.from_arrow(batch["length"]).values[order]
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    rows = rows[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    ends = max_ends[is_boundary[1:]]

    data = words.joined.data
    text_bounds = words.joined.bounds
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[ends], text_bounds[rows + 1] - 1
    )
    spans = RaggedArray(
        np.column_stack([words.starts[starts], byte_ends]),
        sizes_to_offsets(np.bincount(rows, minlength=len(batch))),
    )
    texts = []
    for start, end, doc_spans in zip(
        text_bounds[:-1], text_bounds[1:] - 1, spans, strict=True
    ):
        offsets = [start, *doc_spans.ravel().tolist(), end]
        texts.append(
            b"".join(
                data[left:right]
                for left, right in zip(offsets[0::2], offsets[1::2], strict=True)
            )
        )

    removed = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], ends - starts], ["start", "length"]
    )
    removed = pa.ListArray.from_arrays(spans.bounds.astype(np.int32), removed)
    return (
        batch["doc_id"],
        texts,
        np.diff(words.bounds),
        spans.sums(ends - starts),
        removed,
    )
