"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

Stop words are frequent in prose but rare in menus and advertisements. A spot signature combines such an anchor word
with the chain of content words that follows it, so a text's signature set captures its prose and ignores boilerplate.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets, is_in, hash64
from tillhouse.llm.corpus import (
    Columns,
    clean_text,
    map_texts,
    materialize_and_clean_shuffles,
    prepare_texts,
)
from tillhouse.llm.linking import to_fraction, group_similar, compute_set_digests
from tillhouse.llm.lookup import count_keys
from tillhouse.llm.words import split_normalized_words
from tillhouse.operators.combine import join_skewed_to_aggregate


@dataclass(frozen=True)
class SpotSigner:
    """Computes spot signatures from the anchor word hashes in `anchors`.

    Each chain takes every `distance`-th content word after an anchor, up to `chain_length` words.
    """

    anchors: np.ndarray
    distance: int = 1
    chain_length: int = 2

    @classmethod
    def from_words(cls, anchors: Sequence[str], **chain_options: int) -> SpotSigner:
        """Create a signer from a fixed list of anchor words, so fingerprints are comparable across corpora."""
        return cls(
            split_normalized_words(pa.array(anchors, pa.string())).hashes().values,
            **chain_options,
        )

    @classmethod
    def from_corpus(
        cls, docs: DataFrame, anchor_words: int = 64, **chain_options: int
    ) -> SpotSigner:
        """Create a signer from the corpus's most frequent words, regardless of language. Ties are broken by hash."""
        counts = count_keys(
            prepare_texts(docs), lambda texts: split_normalized_words(texts).hashes()
        )
        top_words = materialize_and_clean_shuffles(
            counts.orderBy(F.desc("count"), "key").limit(anchor_words), "anchor-words"
        )
        return cls(
            np.array([row.key for row in top_words.collect()], np.int64).view(
                np.uint64
            ),
            **chain_options,
        )

    def sign(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct signatures of each text. Chains do not cross text boundaries.

        Any text with words has at least one signature: the first word always starts a chain, and in a text without
        anchors every word does.
        """
        words = split_normalized_words(texts).hashes()
        is_anchor = is_in(words.values, self.anchors)
        starts_chain = is_anchor | (words.sums(is_anchor) == 0)[words.owners]
        starts_chain[words.bounds[:-1][words.sizes > 0]] = True
        chain_heads = words.where(starts_chain)

        content_hashes = np.append(words.values[~is_anchor], np.uint64(0))
        content_offsets = sizes_to_offsets(~is_anchor)
        starts = content_offsets[1:][starts_chain]
        ends = content_offsets[words.bounds[1:]][chain_heads.owners]
        signatures = chain_heads.values
        for step in range(1, self.chain_length + 1):
            positions = starts + step * self.distance - 1
            signatures = (
                hash64(signatures)
                ^ content_hashes[np.where(positions < ends, positions, -1)]
            )
        return RaggedArray(signatures, chain_heads.bounds).distinct()


def fingerprint_texts(
    df: DataFrame, signer: SpotSigner, compare_with: Sequence[str] = ()
) -> DataFrame:
    """Replace `text` with `fingerprint`, the Base64 encoding of its signatures as big-endian 64-bit integers.

    Each text column in `compare_with` is replaced by `<name>_fingerprint` and `near_<name>`, the Jaccard similarity of
    the two fingerprints. Null texts and texts without words get an empty fingerprint, and two empty fingerprints have
    similarity 1. All rows are preserved, including duplicates and rows without an id. Other columns pass through
    unless an output column has the same name.
    """
    new_columns = {"fingerprint": "string"}
    for name in compare_with:
        new_columns |= {f"{name}_fingerprint": "string", f"near_{name}": "double"}
    # Pack passthrough columns into a struct to avoid name conflicts. The placeholder `text` field keeps it non-empty.
    passthrough = F.struct(
        *[f"`{name}`" for name in df.drop("text", *compare_with, *new_columns).columns],
        F.lit(0).alias("text"),
    )
    texts = df.select(
        passthrough.alias("_rest"),
        *[clean_text(name).alias(name) for name in ("text", *compare_with)],
    )

    def encode_fingerprints(signature_sets: RaggedArray) -> list[bytes]:
        return [
            base64.b64encode(signatures.astype(">u8")) for signatures in signature_sets
        ]

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        text_sets = signer.sign(batch["text"])
        columns = [batch["_rest"], encode_fingerprints(text_sets)]
        for name in compare_with:
            other_sets = signer.sign(batch[name])
            columns += [
                encode_fingerprints(other_sets),
                [jaccard(*pair) for pair in zip(text_sets, other_sets, strict=True)],
            ]
        return columns

    schema = ", ".join(
        [
            texts.select("_rest").schema.toDDL(),
            *(f"{name} {dtype}" for name, dtype in new_columns.items()),
        ]
    )
    return (
        map_texts(texts, fingerprint_batch, schema)
        .select("_rest.*", *new_columns)
        .drop("text")
    )


def jaccard(first: np.ndarray, second: np.ndarray) -> float:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty."""
    intersection_size = len(np.intersect1d(first, second, assume_unique=True))
    union_size = len(first) + len(second) - intersection_size
    return intersection_size / union_size if union_size else 1.0


def find_spot_duplicates(
    docs: DataFrame, signer: SpotSigner, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents whose signatures have a Jaccard similarity of at least `threshold`, with no false negatives.

    Returns each `doc_id` with `n_signatures` and `class_id`, the lowest id in its connected component. Sets are
    partitioned by size so that similar sets fall in the same or adjacent partitions, and are compared only if they also
    share one of their rarest signatures. Null texts and texts without words form singleton clusters. Rows without an
    id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    ratio = to_fraction(threshold)

    def sign_batch(batch: pa.RecordBatch) -> Columns:
        signature_sets = signer.sign(batch["text"])
        return (
            batch["doc_id"],
            signature_sets.sizes,
            compute_set_digests(signature_sets),
            signature_sets.to_arrow(),
        )

    signature_sets = materialize_and_clean_shuffles(
        map_texts(
            prepare_texts(docs),
            sign_batch,
            "doc_id long, size long, digest binary, items array<long>",
        ),
        "spots",
    )
    postings = signature_sets.select("doc_id", "size", F.explode("items").alias("item"))
    shared_postings = join_skewed_to_aggregate(
        postings, postings.groupBy("item").count().where("count > 1"), "item"
    )
    # Prefix filtering: if a match needs n shared signatures, one remains after dropping the n - 1 most frequent.
    frequency_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "item")
    )
    prefixes = shared_postings.withColumn("commonness", frequency_rank.cast("long"))
    prefixes = prefixes.where(
        F.col("commonness") * ratio.denominator >= F.col("size") * ratio.numerator
    )

    size_partition = F.floor(F.log("size") / (1e-9 - math.log(threshold)))
    buckets = prefixes.select(
        "doc_id",
        F.explode(
            F.array(*[F.xxhash64("item", size_partition + offset) for offset in (0, 1)])
        ),
    )
    buckets = buckets.groupBy("doc_id").agg(F.collect_list("col").alias("buckets"))
    profiles = materialize_and_clean_shuffles(
        signature_sets.drop("items").join(buckets, "doc_id", "left"), "spot-profiles"
    )
    clusters = group_similar(
        profiles,
        lambda ids: signature_sets.select("doc_id", "items").join(ids, "doc_id"),
        threshold,
    )
    return clusters.toDF("doc_id", "n_signatures", "class_id")
