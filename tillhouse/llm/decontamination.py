"""Detection of benchmark items that are copied, partially quoted or paraphrased in training documents.

Document and item passages are embedded in a shared latent semantic space, and pairs with high cosine similarity become
candidates. Candidates with enough word overlap are then verified by computing the longest common subsequence (LCS) and
searching for the item's answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets, is_in, concat_ranges
from tillhouse.llm.corpus import (
    Columns,
    arrow_schema,
    clean_text,
    map_texts,
    materialize_and_clean_shuffles,
    prepare_texts,
)
from tillhouse.llm.latent_space import (
    PASSAGE_WORDS,
    NUM_TERMS,
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_idf,
    hashes_to_terms,
    extract_terms,
)
from tillhouse.llm.words import split_normalized_words
from tillhouse.operators.combine import union_all
from tillhouse.storage.workspace import release

_MATCH_SCHEMA = "doc_id long, item_id long, cosine double, lcs_share double, has_quote boolean, has_answer boolean"
_COSINES_AT_ONCE, _WORDS_AT_ONCE = 2**20, 2**16
_MARKS_PER_TERM = 64
# Each fitting task emits a fixed-size matrix, no matter how small its input is.
_MIN_PASSAGES_PER_TASK = 200_000


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a document span leaks a benchmark item.

    A span leaks an item if it contains `copy_share` of the item's words in order, `paraphrase_share` of them plus the
    answer, or `quote_words` consecutive words. A share must be met both over all words and over the rarer half, since
    common words occur in any prose. Items shorter than `min_words` words are inconclusive and are ignored.
    """

    copy_share: float = 0.7
    paraphrase_share: float = 0.5
    quote_words: int = 13
    min_words: int = 8
    closing_words: int = 4


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval.

    The latent space has `rank` dimensions. It is fitted on all passages from one block of items and from the corpus,
    then every corpus passage is searched. A block holds about `block_bytes` of items, which bounds the broadcast size;
    a larger benchmark requires one fit and one search per block.
    """

    rank: int = 128
    min_cosine: float = 0.3
    block_bytes: int = 2**22


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    retrieval: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Return each `doc_id` and leaked `item_id` with the best `cosine` and `lcs_share`, `has_quote` and `has_answer`.

    The benchmark has `item_id`, `text` and an optional `answer`. An item without an answer is treated as a completion
    task whose answer is its final words. Matching ignores case and punctuation. Null and empty texts never match,
    items are deduplicated, and an item without an id is reported with a null id. Documents without an id are dropped,
    the rest are deduplicated by id, and extra columns are ignored.
    """
    return _find_leaks(prepare_texts(docs), benchmark, rules, retrieval)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    retrieval: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Return one row per document with a `contaminated` flag, sorted `item_ids` and the best `lcs_share` (0 if none).

    Nulls, empty texts and duplicates are handled as in `find_leaks`.
    """
    texts = prepare_texts(docs)
    leaks = _find_leaks(texts, benchmark, rules, retrieval).groupBy("doc_id")
    leaks = leaks.agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.max("lcs_share").alias("lcs_share"),
    )
    return (
        texts.select("doc_id")
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
            F.zeroifnull("lcs_share").alias("lcs_share"),
        )
    )


def common_subsequence(item_words: list[int], words: list[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm with one bit per item word (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(item_words):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(item_words)) - 1
    for word_mask in filter(None, map(position_masks.get, words)):
        matched = unmatched & word_mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(item_words) - unmatched.bit_count()


def _ngrams(words: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[offset:] for offset in range(length))))


def _ngram_hash_sums(words: np.ndarray, length: int) -> np.ndarray:
    """Sum word hashes over a sliding window of `length` words. Equal n-grams have equal sums."""
    prefix_sums = np.concatenate([np.zeros(1, words.dtype), np.cumsum(words)])
    return prefix_sums[length:] - prefix_sums[: max(len(prefix_sums) - length, 0)]


@dataclass(frozen=True)
class _ItemBlock:
    """Search index for a block of benchmark items. `probes` has one column per passage in `passages`."""

    ids: list[int | None]
    words: RaggedArray
    rare_words: RaggedArray
    answers: RaggedArray
    passages: Passages
    space: LatentSpace
    probes: np.ndarray
    min_cosines: np.ndarray

    @classmethod
    def embed(
        cls, items: pa.Table, space: LatentSpace, min_cosine: float
    ) -> _ItemBlock:
        words, answers = (
            split_normalized_words(items[name].combine_chunks()).hashes()
            for name in ("text", "answer")
        )
        idf_weights = RaggedArray(
            space.idf[hashes_to_terms(words.values)], words.bounds
        )
        medians = np.array([np.median(row) if len(row) else 0 for row in idf_weights])
        rare_words = words.where(idf_weights.values >= medians[words.owners])
        passages = Passages.cut(words)
        vectors = space.embed(passages)
        # Scale so that a passage scores 1 against itself regardless of projection loss.
        probes = vectors.T / np.maximum(np.square(vectors).sum(axis=1), 1e-12)
        # Lower the threshold for items that cover only part of a document passage, since they cannot score as high.
        coverage = np.minimum(
            (words.sizes[passages.rows] - passages.starts) / PASSAGE_WORDS, 1
        )
        min_cosines = (min_cosine * np.sqrt(coverage)).astype(np.float32)
        return cls(
            items["item_id"].to_pylist(),
            words,
            rare_words,
            answers,
            passages,
            space,
            probes,
            min_cosines,
        )

    @cached_property
    def rare_marks(self) -> tuple[np.ndarray, np.ndarray]:
        """Per-item offsets and a bitmap that is set at `offset + term` for each of an item's rare terms.

        Item ranges overlap to save memory, so lookups can give false positives but never false negatives.
        """
        offsets = self.rare_words.bounds * _MARKS_PER_TERM
        bitmap = np.zeros(offsets[-1] + NUM_TERMS, bool)
        bitmap[
            offsets[self.rare_words.owners] + hashes_to_terms(self.rare_words.values)
        ] = True
        return offsets, bitmap

    def candidates(self, words: RaggedArray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidates in size-bounded chunks of (document row, item row, cosine, span start, span end) arrays."""
        passages = Passages.cut(words)
        vectors = self.space.embed(passages)
        batch_size = _COSINES_AT_ONCE // len(self.min_cosines) + 1
        for batch_start in range(0, len(vectors), batch_size):
            cosines = vectors[batch_start : batch_start + batch_size] @ self.probes
            hits = np.flatnonzero(cosines >= self.min_cosines)
            doc_passages = batch_start + hits // cosines.shape[1]
            item_passages = hits % cosines.shape[1]
            doc_rows = passages.rows[doc_passages]
            item_rows = self.passages.rows[item_passages]
            aligned_starts = (
                words.bounds[doc_rows]
                + passages.starts[doc_passages]
                - self.passages.starts[item_passages]
            )
            starts = np.maximum(aligned_starts - PASSAGE_WORDS, words.bounds[doc_rows])
            ends = (
                aligned_starts
                + self.words.sizes[item_rows]
                + self.answers.sizes[item_rows]
                + PASSAGE_WORDS
            )
            ends = np.minimum(ends, words.bounds[doc_rows + 1])
            split_indices = (
                np.flatnonzero(np.diff(np.cumsum(ends - starts) // _WORDS_AT_ONCE)) + 1
            )
            columns = (
                doc_rows,
                item_rows,
                np.minimum(cosines.flat[hits], 1),
                starts,
                ends,
            )
            yield from zip(
                *(np.split(column, split_indices) for column in columns), strict=True
            )

    def may_leak(
        self,
        item_rows: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        terms: np.ndarray,
        quotes: np.ndarray,
        rules: LeakRules,
    ) -> np.ndarray:
        """Return a mask of the spans of `terms` that may leak their items. Never rejects a span that `check` accepts.

        A span passes if it has enough of the item's rare words in any order, or an n-gram starting at one of `quotes`.
        """
        (offsets, bitmap), sizes = self.rare_marks, ends - starts
        is_rare = bitmap.take(
            np.repeat(offsets[item_rows], sizes)
            + terms.take(concat_ranges(starts, sizes))
        )
        shares = (
            np.diff(np.searchsorted(np.flatnonzero(is_rare), sizes_to_offsets(sizes)))
            / self.rare_words.sizes[item_rows]
        )
        has_quote = np.searchsorted(quotes, starts) < np.searchsorted(
            quotes, ends - rules.quote_words, "right"
        )
        return has_quote | (shares >= min(rules.paraphrase_share, rules.copy_share))

    def check(
        self, item_row: int, span: np.ndarray, rules: LeakRules
    ) -> tuple[float, bool, bool] | None:
        """Return `(lcs_share, has_quote, has_answer)` if the span leaks the item at `item_row`, otherwise None."""
        item_words = self.words[item_row]
        words = span.tolist()
        lcs_length = common_subsequence(item_words.tolist(), words)
        if len(item_words) < rules.min_words or lcs_length < min(
            rules.quote_words, rules.paraphrase_share * len(item_words)
        ):
            return None
        has_quote = bool(
            _ngrams(item_words.tolist(), rules.quote_words)
            & _ngrams(words, rules.quote_words)
        )
        rare_words = self.rare_words[item_row].tolist()
        lcs_share = min(
            lcs_length / len(item_words),
            common_subsequence(rare_words, words) / len(rare_words),
        )
        answer = (
            self.answers[item_row]
            if self.answers.sizes[item_row]
            else item_words[-rules.closing_words :]
        )
        has_answer = answer.tobytes() in span.tobytes()
        is_leak = has_quote or lcs_share >= (
            rules.paraphrase_share if has_answer else rules.copy_share
        )
        return (lcs_share, has_quote, has_answer) if is_leak else None


def _find_leaks(
    texts: DataFrame, benchmark: DataFrame, rules: LeakRules, retrieval: RetrievalConfig
) -> DataFrame:
    spark = texts.sparkSession
    answer = clean_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        clean_text().alias("text"),
        answer.alias("answer"),
    )
    item_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("text", "answer")) + 64)).first()[0]
        or 0
    )
    num_blocks = math.ceil(item_bytes / retrieval.block_bytes)

    corpus_terms = materialize_and_clean_shuffles(extract_terms(texts), "corpus-terms")
    idf, num_corpus_passages = compute_idf(corpus_terms)

    matches = [
        spark.createDataFrame(arrow_schema(_MATCH_SCHEMA).empty_table(), _MATCH_SCHEMA)
    ]
    for block_id in range(num_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).distinct()
        table = block.toArrow().sort_by(
            [("text", "ascending"), ("answer", "ascending")]
        )
        num_item_passages = len(
            Passages.cut(
                split_normalized_words(table["text"].combine_chunks()).hashes()
            ).rows
        )
        if not num_item_passages:
            continue
        # Cap the corpus's total weight at that of the items so that the latent space represents both.
        corpus_weight = min(
            math.sqrt(num_item_passages / max(num_corpus_passages, 1)), 1.0
        )
        item_terms = materialize_and_clean_shuffles(extract_terms(block), "item-terms")
        training_terms = item_terms.withColumn("weight", F.lit(1.0)).union(
            corpus_terms.withColumn("weight", F.lit(corpus_weight))
        )
        num_partitions = math.ceil(
            (num_item_passages + num_corpus_passages) / _MIN_PASSAGES_PER_TASK
        )
        space = fit_latent_space(
            training_terms.coalesce(num_partitions), idf, retrieval.rank
        )
        release(item_terms)
        broadcast_block = spark.sparkContext.broadcast(
            _ItemBlock.embed(table, space, retrieval.min_cosine)
        )
        matches.append(
            map_texts(
                texts,
                partial(_search_batch, shared=broadcast_block, rules=rules),
                _MATCH_SCHEMA,
            )
        )
    release(corpus_terms)
    max_exprs = [F.max(name).alias(name) for name in matches[0].columns[2:]]
    return union_all(matches).groupBy("doc_id", "item_id").agg(*max_exprs)


def _search_batch(
    batch: pa.RecordBatch, shared: Broadcast, rules: LeakRules
) -> Columns:
    block: _ItemBlock = shared.value
    words = split_normalized_words(batch["text"]).hashes()
    doc_ids = batch["doc_id"].to_pylist()
    doc_ngrams, item_ngrams = (
        _ngram_hash_sums(hashes.values, rules.quote_words)
        for hashes in (words, block.words)
    )
    terms = hashes_to_terms(words.values)
    quote_starts = np.flatnonzero(is_in(doc_ngrams, item_ngrams))
    max_cosines, rows = {}, []
    for columns in block.candidates(words):
        _, item_rows, _, starts, ends = columns
        mask = block.may_leak(item_rows, starts, ends, terms, quote_starts, rules)
        for doc_row, item_row, cosine, start, end in zip(
            *(column[mask].tolist() for column in columns), strict=True
        ):
            max_cosines[doc_row, item_row, start, end] = max(
                max_cosines.get((doc_row, item_row, start, end), 0.0), cosine
            )
    for (doc_row, item_row, start, end), cosine in max_cosines.items():
        if evidence := block.check(item_row, words.values[start:end], rules):
            rows.append((doc_ids[doc_row], block.ids[item_row], cosine, *evidence))
    return [[row[column] for row in rows] for column in range(6)]
