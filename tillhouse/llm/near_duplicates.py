"""Near-duplicate detection with SuperMinHash (Ertl, 2017), LSH banding, exact verification and union-find."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets, hash64, concat_ranges
from tillhouse.llm.corpus import (
    Columns,
    map_texts,
    materialize_and_clean_shuffles,
    prepare_texts,
)
from tillhouse.llm.linking import BLOCK_ITEMS, group_similar, compute_set_digests
from tillhouse.llm.words import split_lowercase_words, hash_phrases

SIGNATURE_LENGTH = 128
MAX_FALSE_NEGATIVE_RATE = 1e-6

_UNSET = np.iinfo(np.uint64).max


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Returns each document's `doc_id`, `n_shingles`, `component_id` (the minimum id in its connected component) and
    `kept` (true for the document with that id). Words are split on ASCII whitespace, and only A-Z is lowercased. A text
    shorter than `shingle_words` forms one shingle. Null or blank texts have no shingles, never match and are kept.
    Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    texts = prepare_texts(docs)
    compute_profiles = partial(
        _compute_lsh_profiles,
        shingle_words=shingle_words,
        band_rows=choose_rows_per_band(threshold),
    )
    profiles = map_texts(
        texts,
        compute_profiles,
        "doc_id long, size long, digest binary, buckets array<long>",
    )

    def load_shingle_sets(candidate_ids: DataFrame) -> DataFrame:
        # The candidate count grows with the corpus, so always use a sort-merge join rather than a broadcast.
        return map_texts(
            texts.join(candidate_ids.hint("merge"), "doc_id"),
            lambda batch: (
                batch["doc_id"],
                build_shingle_sets(batch["text"], shingle_words).to_arrow(),
            ),
            "doc_id long, items array<long>",
        )

    components = group_similar(
        materialize_and_clean_shuffles(profiles, "signatures"),
        load_shingle_sets,
        threshold,
        block_items,
    )
    return components.withColumnRenamed("size", "n_shingles").withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the sorted hashes of each text's distinct shingles."""
    words = split_lowercase_words(texts).hashes()
    counts = np.maximum(words.sizes - shingle_words + 1, words.sizes > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.minimum(starts + shingle_words, np.repeat(words.bounds[1:], counts))
    return RaggedArray(
        hash_phrases(words.values, starts, ends), sizes_to_offsets(counts)
    ).distinct()


def super_minhash(sets: RaggedArray, length: int = SIGNATURE_LENGTH) -> np.ndarray:
    """Compute one signature per set. The collision probability per slot equals the sets' Jaccard similarity.

    Each element draws its own Fisher-Yates permutation of the slots and generates a value between `rank` and
    `rank + 1` for its `rank`-th slot. Since no element can fill many slots at low ranks, estimates for small sets have
    about half the variance of independent hashes. A set is finished once all its slots are filled, because later ranks
    cannot lower any value. Large sets finish after one rank, before any permutation has to be stored.
    """
    signatures = np.full((len(sets), length), _UNSET)
    elements, set_indices = sets.values, sets.owners
    permutations = rows = None
    for rank in range(length):
        hashes = hash64(elements, rank)
        swap_indices = rank + ((hashes & 0xFFFFFF) * (length - rank) >> 24).astype(
            np.int64
        )
        slots = permutations[rows, swap_indices] if rank else swap_indices
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * length + slots,
            rank << 40 | hashes >> 24,
        )

        unfinished = (signatures == _UNSET).any(axis=1)[set_indices]
        elements = elements[unfinished]
        set_indices = set_indices[unfinished]
        swap_indices = swap_indices[unfinished]
        if not len(elements):
            break
        if rank:
            rows = rows[unfinished]
        else:
            rows = np.arange(len(elements))
            permutations = np.tile(
                np.arange(length, dtype=np.min_scalar_type(length)), (len(elements), 1)
            )
        permutations[rows, swap_indices] = permutations[rows, rank]
    return signatures


def choose_rows_per_band(threshold: float) -> int:
    """Return the largest band size that meets `MAX_FALSE_NEGATIVE_RATE` for a pair at `threshold`, or 1 if none does."""
    valid_band_sizes = [
        rows
        for rows in range(1, SIGNATURE_LENGTH + 1)
        if (1 - threshold**rows) ** (SIGNATURE_LENGTH // rows)
        <= MAX_FALSE_NEGATIVE_RATE
    ]
    return max(valid_band_sizes, default=1)


def _compute_lsh_profiles(
    batch: pa.RecordBatch, shingle_words: int, band_rows: int
) -> Columns:
    sets = build_shingle_sets(batch["text"], shingle_words)
    num_bands = SIGNATURE_LENGTH // band_rows
    slot_hashes = hash64(super_minhash(sets) ^ hash64(np.arange(SIGNATURE_LENGTH)))[
        :, : num_bands * band_rows
    ]
    buckets = RaggedArray(
        slot_hashes.reshape(-1, band_rows).sum(axis=1),
        np.arange(len(sets) + 1) * num_bands,
    )
    return batch["doc_id"], sets.sizes, compute_set_digests(sets), buckets.to_arrow()
