"""Document quality classifier that attends over all passages and learns their weights from document-level labels."""

import math
import string
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    hash64,
    factorize,
    concat_ranges,
)
from tillhouse.llm.attention import LEAST_SPREAD, AttentionNetwork, AdamTrainer
from tillhouse.llm.corpus import (
    Columns,
    group_by_shard,
    map_groups,
    map_texts,
    hash_shard,
    materialize_and_clean_shuffles,
    prepare_texts,
)
from tillhouse.llm.words import hash_phrases, split_words
from tillhouse.operators.combine import broadcast_if_small
from tillhouse.storage.workspace import release

PASSAGE_WORDS = 48
SHARD_DOCUMENTS = 10_000
SHARD_PASSAGES = 100_000

_AVERAGING_ROUNDS = 4
_BYTE_CLASSES = [
    bytes(range(128)),
    bytes(range(128, 256)),
    *(
        group.encode()
        for group in (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            "\n",
            " ",
        )
    ),
    *(char.encode() for char in string.punctuation),
]
# Classes overlap, so each byte maps to the last class that contains it.
_CLASS_OF_BYTE = bytes(
    max(i for i, group in enumerate(_BYTE_CLASSES) if byte in group)
    for byte in range(256)
)
_WORD_LENGTHS = 16
_WORD_BINS = 32
_REPEATS_AND_SIZES = 5
NUM_FEATURES = len(_BYTE_CLASSES) + _WORD_LENGTHS + _WORD_BINS + _REPEATS_AND_SIZES


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = SHARD_DOCUMENTS,
    max_passages: int = SHARD_PASSAGES,
) -> AttentionNetwork:
    """Train on all labelled documents, hash-partitioned by id into shards that meet both size limits on average.

    One task trains on each shard, and weights are periodically averaged across shards (McDonald et al., 2010).

    `labels` has a `doc_id` and a `label_col` of 0 or 1. Nulls and other values are ignored, and multiple labels for one
    document are averaged. With no labelled documents, the classifier scores every text 0.5. Features use only the text.
    """
    texts = prepare_texts(docs)
    doc_labels = labels.select(
        "doc_id", F.col(label_col).try_cast("double").alias("label")
    ).where("label IN (0, 1)")
    doc_labels = materialize_and_clean_shuffles(
        doc_labels.groupBy("doc_id").agg(F.avg("label").alias("label")), "marks"
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        bags = encode_passages(batch["text"])
        return (
            batch["doc_id"],
            batch["label"],
            bags.sizes,
            [bag.astype("<f4").tobytes() for bag in bags],
        )

    schema = "doc_id long, label double, passages long, features binary"
    bags = materialize_and_clean_shuffles(
        map_texts(
            texts.join(broadcast_if_small(doc_labels), "doc_id"), encode_batch, schema
        ),
        "bags",
    )
    release(doc_labels)
    num_docs, num_passages = bags.agg(
        F.count("*"), F.zeroifnull(F.sum("passages"))
    ).first()
    num_shards = math.ceil(max(num_docs / max_documents, num_passages / max_passages))
    if num_shards:
        network = _fit_in_shards(
            bags.select("*", hash_shard("doc_id", num_shards)),
            num_shards,
            num_docs,
            num_passages,
        )
    else:
        network = AttentionNetwork.untrained(
            np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES), np.random.default_rng(0)
        )
    release(bags)
    return network


def classify(docs: DataFrame, network: AttentionNetwork) -> DataFrame:
    """Return each `doc_id` with its `score` in [0, 1], `n_passages` and the `key_passage` with the highest `attention`.

    Passages are zero-indexed, and ties resolve to the first. A null or empty text counts as one empty passage. Rows
    with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        bags = encode_passages(batch["text"])
        result = network.forward(bags)
        key_passages = np.array(
            [weights.argmax() for weights in RaggedArray(result.attention, bags.bounds)]
        )
        return (
            batch["doc_id"],
            result.scores,
            bags.sizes,
            key_passages,
            result.attention[bags.bounds[:-1] + key_passages],
        )

    schema = (
        "doc_id long, score double, n_passages long, key_passage long, attention double"
    )
    return map_texts(prepare_texts(docs), score_batch, schema)


def encode_passages(texts: pa.Array) -> RaggedArray:
    """Split each text evenly into passages of at most `PASSAGE_WORDS` words, with `NUM_FEATURES` features each.

    Features cover the relative frequencies of byte classes, word lengths and word hash buckets; the fractions of words
    that repeat the previous word, an earlier word in the passage or an earlier trigram in the document; and the
    lengths of the passage and the document.
    """
    word_spans = split_words(texts)
    words = word_spans.hashes()
    passage_counts = np.maximum(-(-words.sizes // PASSAGE_WORDS), 1)
    bags = RaggedArray(
        concat_ranges(0, passage_counts), sizes_to_offsets(passage_counts)
    )
    passage_starts = (
        words.bounds[bags.owners]
        + bags.values * words.sizes[bags.owners] // passage_counts[bags.owners]
    )
    passages = RaggedArray(words.values, np.append(passage_starts, len(words.values)))

    text_bounds = word_spans.joined.bounds
    byte_bounds = np.append(word_spans.starts, 0)[passages.bounds]
    byte_bounds[bags.bounds] = text_bounds
    classes = np.frombuffer(word_spans.joined.data.translate(_CLASS_OF_BYTE), np.uint8)[
        text_bounds[0] : text_bounds[-1]
    ]

    def compute_sqrt_frequencies(
        rows: RaggedArray, bin_ids: np.ndarray, num_bins: int
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(len(rows)) * num_bins, rows.sizes) + bin_ids
        counts = np.bincount(flat_indices, minlength=len(rows) * num_bins).reshape(
            -1, num_bins
        )
        return np.sqrt(counts / np.maximum(rows.sizes, 1)[:, None])

    def flag_duplicates(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        codes, first_indices = factorize(values ^ hash64(group_ids))
        return first_indices[codes] < positions

    positions = np.arange(len(words.values))
    trigrams = hash_phrases(
        words.values,
        np.maximum(positions - 2, words.bounds[words.owners]),
        positions + 1,
    )
    repeats_previous = (words.values == words.values[positions - 1]) & (
        positions > words.bounds[words.owners]
    )
    repeat_masks = [
        repeats_previous,
        flag_duplicates(words.values, passages.owners),
        flag_duplicates(trigrams, words.owners),
    ]
    features = [
        compute_sqrt_frequencies(
            RaggedArray(classes, byte_bounds - text_bounds[0]),
            classes,
            len(_BYTE_CLASSES),
        ),
        compute_sqrt_frequencies(
            passages,
            np.minimum(word_spans.ends - word_spans.starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
        ),
        compute_sqrt_frequencies(
            passages, (words.values % _WORD_BINS).astype(np.int64), _WORD_BINS
        ),
        *(
            compute_sqrt_frequencies(passages, is_repeat, 2)[:, 1]
            for is_repeat in repeat_masks
        ),
        np.log1p(passages.sizes),
        np.log(passage_counts[bags.owners]),
    ]
    return RaggedArray(np.column_stack(features).astype(np.float32), bags.bounds)


def _fit_in_shards(
    bags: DataFrame, num_shards: int, num_docs: int, num_passages: int
) -> AttentionNetwork:
    shards = group_by_shard(bags, num_shards)
    rng = np.random.default_rng(0)

    def compute_moments(
        shard_id: int, bags: RaggedArray, labels: np.ndarray
    ) -> np.ndarray:
        mean = bags.values.mean(axis=0).astype(float)
        std = bags.values.std(axis=0).astype(float)
        return np.array([mean, mean**2 + std**2]) * (len(bags.values) / num_passages)

    def train_shard(
        trainer: AdamTrainer,
        steps: range,
        shard_id: int,
        bags: RaggedArray,
        labels: np.ndarray,
    ) -> np.ndarray:
        shard_rng = np.random.Generator(
            rng.bit_generator.jumped(steps.start * num_shards + shard_id)
        )
        return trainer.advance(bags, labels, steps, shard_rng).state * (
            len(bags) / num_docs
        )

    feature_mean, second_moment = _sum_over_shards(shards, compute_moments).reshape(
        2, -1
    )
    feature_std = (
        np.sqrt(np.maximum(second_moment - feature_mean**2, 0)).astype(np.float32)
        + LEAST_SPREAD
    )
    network = AttentionNetwork.untrained(
        feature_mean.astype(np.float32), feature_std, rng
    )
    trainer = AdamTrainer.begin(network, math.ceil(num_docs / num_shards))
    num_rounds = _AVERAGING_ROUNDS if num_shards > 1 else 1
    for start, end in pairwise(
        trainer.steps * i // num_rounds for i in range(num_rounds + 1)
    ):
        state = _sum_over_shards(
            shards, partial(train_shard, trainer, range(start, end))
        )
        trainer = replace(trainer, state=state.reshape(trainer.state.shape))
    return trainer.network


def _sum_over_shards(
    shards: GroupedData, shard_fn: Callable[[int, RaggedArray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `shard_fn` to each shard's id, bags and labels, and return the flattened element-wise sum."""

    def compute_shard_values(shard: pa.Table) -> Columns:
        order = np.argsort(shard["doc_id"].to_numpy())
        features = np.frombuffer(
            b"".join(shard["features"][row].as_buffer() for row in order), "<f4"
        )
        bags = RaggedArray(
            features.reshape(-1, NUM_FEATURES),
            sizes_to_offsets(shard["passages"].to_numpy()[order]),
        )
        values = shard_fn(
            shard["shard"][0].as_py(), bags, shard["label"].to_numpy()[order]
        ).ravel()
        return np.arange(len(values)), values

    sums = (
        map_groups(shards, compute_shard_values, "place long, value double")
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
    )
    sums = materialize_and_clean_shuffles(sums, "sums")
    total = sums.toArrow().sort_by("place")["value"].to_numpy().copy()
    release(sums)
    return total
