"""Latent semantic analysis of passages using hashed TF-IDF vectors and randomized SVD (Halko et al., 2011)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from tillhouse.llm.corpus import (
    Columns,
    arrow_schema,
    map_groups,
    map_texts,
    split_batches,
    materialize_and_clean_shuffles,
    to_record_batch,
)
from tillhouse.llm.words import split_normalized_words
from tillhouse.storage.workspace import release

NUM_TERMS = 2**14
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

# An extra term with zero weight pads short passages.
_PADDING_TERM = NUM_TERMS
_SUMMED_AT_ONCE, _STRIPE_VALUES = 256, 2**14
_TERM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Passages:
    """Sliding-window passages with 50% overlap that cover every word in a batch of texts.

    Texts are split into `halves` of `STRIDE` terms. Passage `i` consists of half `firsts[i]` and the next one, and
    begins at word offset `starts[i]` of the text in row `rows[i]`.
    """

    halves: np.ndarray
    firsts: np.ndarray
    rows: np.ndarray
    starts: np.ndarray

    @classmethod
    def cut(cls, word_hashes: RaggedArray) -> Passages:
        """Build passages from each text's word hashes. A text without words produces no passages."""
        return cls.of_terms(
            RaggedArray(hashes_to_terms(word_hashes.values), word_hashes.bounds)
        )

    @classmethod
    def of_terms(cls, terms: RaggedArray) -> Passages:
        """Build passages from each text's term IDs."""
        counts = np.maximum(-(-terms.sizes // STRIDE) - 1, terms.sizes > 0)
        half_offsets = sizes_to_offsets(counts + 1)
        halves = np.full(half_offsets[-1] * STRIDE, _PADDING_TERM, np.uint16)
        halves[concat_ranges(half_offsets[:-1] * STRIDE, terms.sizes)] = terms.values
        rows = np.repeat(np.arange(len(terms)), counts)
        return cls(
            halves.reshape(-1, STRIDE),
            concat_ranges(half_offsets[:-1], counts),
            rows,
            concat_ranges(0, counts) * STRIDE,
        )

    @cached_property
    def terms(self) -> np.ndarray:
        """The sorted term IDs of each passage, one passage per row."""
        terms = self.halves.take(self.firsts[:, None] + np.arange(2), axis=0).reshape(
            -1, PASSAGE_WORDS
        )
        # Sort as int32 because few CPUs have SIMD support for sorting 16-bit integers.
        return np.sort(terms.astype(np.int32), axis=1).astype(np.uint16)


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: each term's `idf` and its IDF-weighted row of the top right singular vectors."""

    idf: np.ndarray
    term_vectors: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Project each passage's L2-normalized TF-IDF vector. Passages the space does not span get a small norm."""
        half_vectors = _gather_sum_rows(self.term_vectors, passages.halves)
        embeddings = (half_vectors[:-1] + half_vectors[1:])[passages.firsts]
        embeddings /= _tfidf_norms(passages.terms, self.idf)[:, None]
        return embeddings


def hashes_to_terms(word_hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term IDs (feature hashing)."""
    return (word_hashes & NUM_TERMS - 1).astype(np.int32)


def extract_terms(texts: DataFrame) -> DataFrame:
    """Return each text's `terms` in word order, packed as little-endian 16-bit integers."""

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        hashes = split_normalized_words(batch["text"]).hashes()
        return [
            [
                terms.tobytes()
                for terms in RaggedArray(
                    hashes_to_terms(hashes.values).astype("<u2"), hashes.bounds
                )
            ]
        ]

    return map_texts(texts.select("text"), encode_batch, "terms binary")


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all passages, and the passage count. Accepts a `text` or `terms` column."""

    def count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(NUM_TERMS + 2, np.int64)
        for batch in split_batches(batches, column="terms"):
            terms = _terms_to_passages(batch["terms"]).terms
            counts += np.bincount(terms.ravel(), minlength=len(counts))
            counts -= np.bincount(
                terms.take(_find_duplicate_positions(terms)), minlength=len(counts)
            )
            counts[-1] += len(terms)
        return counts

    counts = _sum_over_partitions(
        texts if "terms" in texts.columns else extract_terms(texts),
        count_document_frequencies,
        NUM_TERMS + 2,
        "long",
    )
    idf = np.log1p((counts[-1] + 1) / (counts[:-1] + 1)).astype(np.float32)
    idf[_PADDING_TERM] = 0
    return idf, int(counts[-1])


def fit_latent_space(
    texts: DataFrame, idf: np.ndarray, rank: int, power_steps: int = 2, seed: int = 0
) -> LatentSpace:
    """Compute the top singular vectors of the passage-term matrix A from the `terms` and `weight` columns.

    A has one row per passage: its L2-normalized TF-IDF vector scaled by the text's weight.
    A stays distributed and is scanned once per power iteration. Tasks multiply a tall-and-skinny random matrix by their
    partition's contribution to A'A, and only that fixed-size matrix is orthonormalized between iterations. The final
    product spans the singular vectors, and the Nystrom method (algorithm 5.5 in Halko et al.) orders them without
    another pass over A.
    """
    product = np.random.default_rng(seed).standard_normal((NUM_TERMS + 1, rank + 8))
    for _ in range(max(power_steps, 1)):
        basis = np.linalg.qr(product).Q
        product = _multiply_by_gram_matrix(texts, idf, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    # Eigenvalues below this floor are rounding errors from the tasks' float32 arithmetic.
    factor = (
        product
        @ eigenvectors
        / np.sqrt(np.maximum(eigenvalues, 1e-5 * eigenvalues[-1] or 1))
    )
    singular_vectors = np.linalg.svd(factor, full_matrices=False).U[:, :rank]
    return LatentSpace(
        idf, (idf[:, None] * singular_vectors).astype(np.float32, order="C")
    )


def _terms_to_passages(terms: pa.Array) -> Passages:
    """Build passages from a column of term IDs stored as lists or packed binary."""
    if pa.types.is_list(terms.type):
        return Passages.of_terms(RaggedArray.from_arrow(terms))
    offsets = sizes_to_offsets(pc.binary_length(terms).to_numpy() // 2)
    return Passages.of_terms(
        RaggedArray(np.frombuffer(b"".join(terms.to_pylist()), "<u2"), offsets)
    )


def _multiply_by_gram_matrix(
    texts: DataFrame, idf: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    broadcast_matrix = texts.sparkSession.sparkContext.broadcast(
        (idf[:, None] * matrix).astype(np.float32)
    )

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        product = np.zeros_like(broadcast_matrix.value)
        for batch in split_batches(batches, column="terms"):
            passages = _terms_to_passages(batch["terms"])
            # Adjacent halves from different texts do not form a passage, so their scale stays zero.
            scales = np.zeros(len(passages.halves) - 1, np.float32)
            scales[passages.firsts] = batch["weight"].to_numpy()[
                passages.rows
            ] / _tfidf_norms(passages.terms, idf)
            half_vectors = _gather_sum_rows(broadcast_matrix.value, passages.halves)
            passage_vectors = half_vectors[:-1] + half_vectors[1:]
            passage_vectors *= np.square(scales)[:, None]
            # Each half accumulates the vectors of both passages that contain it.
            half_vectors[:-1], half_vectors[-1] = passage_vectors, 0
            half_vectors[1:] += passage_vectors
            _scatter_add_rows(product, passages.halves, half_vectors)
        return (product * idf[:, None]).ravel()

    product = _sum_over_partitions(
        texts, multiply_partition, matrix.size, "float"
    ).reshape(matrix.shape)
    broadcast_matrix.destroy()
    return product


def _sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    value_type: str,
) -> np.ndarray:
    """Sum one vector per partition, tree-aggregating by stripe so no task gets more than a few hundred stripes."""
    schema = f"stripe int, branch int, values array<{value_type}>"
    pa_schema = arrow_schema(schema)
    offsets = np.append(np.arange(0, size, _STRIPE_VALUES), size)

    def emit_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = RaggedArray(partition_fn(batches), offsets)
        branch_ids = np.full(
            len(stripes), TaskContext.get().partitionId() // _SUMMED_AT_ONCE
        )
        yield to_record_batch(
            [np.arange(len(stripes)), branch_ids, stripes.to_arrow()], pa_schema
        )

    def sum_group(group: pa.Table) -> Columns:
        total = (
            RaggedArray.from_arrow(group["values"])
            .values.reshape(len(group), -1)
            .sum(axis=0)
        )
        return (
            [group["stripe"][0].as_py()],
            [group["branch"][0].as_py() // _SUMMED_AT_ONCE],
            [total],
        )

    sums = df.mapInArrow(emit_stripes, schema)
    num_partials = df.rdd.getNumPartitions()
    while num_partials > 1:
        sums = map_groups(sums.groupBy("stripe", "branch"), sum_group, schema)
        num_partials = -(-num_partials // _SUMMED_AT_ONCE)
    sums = materialize_and_clean_shuffles(sums, "sums")
    total = RaggedArray(np.zeros(size), offsets)
    stripes = sums.toArrow()
    release(sums)
    for stripe_id, values in zip(
        stripes["stripe"].to_pylist(),
        RaggedArray.from_arrow(stripes["values"]),
        strict=True,
    ):
        total[stripe_id][:] += values
    return total.values


def _gather_sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """For each row of `indices`, return the sum of the `matrix` rows it selects."""
    sums = np.zeros((len(indices), matrix.shape[1]), matrix.dtype)
    ones = np.ones(indices.shape[1], matrix.dtype)
    batch_size = -(-_TERM_BATCH_SIZE // indices.shape[1])
    for start in range(0, len(indices), batch_size):
        rows = matrix.take(indices[start : start + batch_size].T, axis=0)
        np.dot(
            ones,
            rows.reshape(len(ones), -1),
            out=sums[start : start + batch_size].ravel(),
        )
    return sums


def _scatter_add_rows(
    matrix: np.ndarray, terms: np.ndarray, vectors: np.ndarray
) -> None:
    """Add `vectors[i]` in place to the `matrix` rows in `terms[i]`. Terms with equal counts are batched together."""
    counts = np.bincount(terms.ravel())
    terms_by_count = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 0) :]
    postings = RaggedArray(
        np.argsort(terms.ravel(), kind="stable") // terms.shape[1],
        sizes_to_offsets(counts),
    ).take(terms_by_count)
    for start, end in pairwise(
        np.flatnonzero(np.diff(postings.sizes, prepend=0, append=0)).tolist()
    ):
        row_indices = postings.values[
            postings.bounds[start] : postings.bounds[end]
        ].reshape(end - start, -1)
        matrix[terms_by_count[start:end]] += _gather_sum_rows(vectors, row_indices)


def _find_duplicate_positions(terms: np.ndarray) -> np.ndarray:
    """Return the flat indices of terms that equal the previous term in their sorted row."""
    is_duplicate = np.empty(terms.shape, bool)
    np.equal(terms.ravel()[1:], terms.ravel()[:-1], out=is_duplicate.ravel()[1:])
    is_duplicate[:, 0] = False
    return np.flatnonzero(is_duplicate)


def _tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of the TF-IDF vector for each row of sorted terms."""
    terms_by_pos = np.ascontiguousarray(terms.T)
    # Successive occurrences of a term are weighted 1, 3, 5, ..., which sums to the squared term frequency.
    weights = np.ones(terms_by_pos.shape, np.uint8)
    for pos in range(1, len(terms_by_pos)):
        weights[pos] += (terms_by_pos[pos] == terms_by_pos[pos - 1]) * (
            weights[pos - 1] + 1
        )
    idf_squared = np.square(idf, dtype=np.float64)
    return np.sqrt(
        sum(
            idf_squared.take(row) * weight
            for row, weight in zip(terms_by_pos, weights, strict=True)
        )
    ).astype(np.float32)
