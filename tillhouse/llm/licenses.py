"""License detection by TF-IDF cosine similarity to templates. License files also apply to their directory tree."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import RaggedArray, is_in
from tillhouse.llm.corpus import (
    Columns,
    clean_text,
    map_texts,
    deduplicate_by_key,
    materialize_and_clean_shuffles,
    prepare_texts,
)
from tillhouse.llm.license_templates import PROPRIETARY, TEMPLATES
from tillhouse.llm.words import (
    WordSpans,
    hash_phrases,
    split_normalized_words,
    get_ngram_starts,
)
from tillhouse.operators.combine import join_skewed_to_aggregate
from tillhouse.session import create_local_df

MIN_COSINE = 0.8
UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying)([-._].*)?$"

# A candidate notice is a span of template word trigrams (seeds), with gaps allowed for a name or a year.
_SEED_WORDS, _MAX_GAP_WORDS = 3, 6


def detect_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return `doc_id`, `license`, `cosine` and `licenses_found` for each document with a notice anywhere in its text.

    `templates` holds (license ID, text) pairs. Terms are word unigrams and bigrams, weighted by IDF across licenses.
    A template with a version number only matches notices containing that number. If a document has several notices,
    any license takes precedence over "all rights reserved", then the earliest is chosen, because notices for bundled
    code follow the file's own. Ties are broken by highest weight, then by greatest license ID. Null and empty texts
    have no notice. Rows with a null ID are dropped, rows are deduplicated by ID, and other columns are ignored.
    """
    spark = docs.sparkSession
    template_words = split_normalized_words(
        pa.array([text for _, text in templates], pa.string())
    )
    find_notices = partial(
        _find_notices, seeds=np.unique(_hash_seed_ngrams(template_words.hashes())[1])
    )
    notices = materialize_and_clean_shuffles(
        map_texts(
            prepare_texts(docs), find_notices, "doc_id long, start long, notice string"
        ),
        "notices",
    )

    normalized_texts = [
        _decode_word_span(template_words, start, end)
        for start, end in pairwise(template_words.bounds)
    ]
    templates_df = create_local_df(
        spark,
        set(zip((license_id for license_id, _ in templates), normalized_texts)),
        "license string, wording string",
    )
    matches = _match_templates(notices.select("notice").distinct(), templates_df).where(
        F.col("cosine") >= min_cosine
    )
    priority = F.struct(
        F.col("license") != PROPRIETARY, -F.col("start"), "weight", "license", "cosine"
    )
    return (
        join_skewed_to_aggregate(notices, matches, "notice")
        .groupBy("doc_id")
        .agg(
            F.max(priority).alias("best"),
            F.sort_array(F.collect_set("license")).alias("licenses_found"),
        )
        .select("doc_id", "best.license", "best.cosine", "licenses_found")
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Resolve the `license` and its `cosine` similarity for each file, given `doc_id`, `path` and `text` columns.

    `origin` is "own" for a notice in the file, "inherited" for a license file in the nearest ancestor directory, or
    "none". `granted_by` is the ID of the file that declares the license. A license file that matches no template
    yields NOASSERTION, which overrides license files higher up. If a directory has several, the best match is chosen,
    with ties broken by lowest ID. A file with a null path inherits nothing. Other edge cases are handled as in
    `detect_licenses`.
    """
    files = deduplicate_by_key(
        files.select(F.col("doc_id").cast("long"), "path", clean_text().alias("text"))
    )
    parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    file_paths = files.select(
        "doc_id",
        "path",
        F.when(
            F.col("path").isNotNull(),
            F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))),
        ).alias("folder"),
        F.try_element_at(parts, F.lit(-1))
        .rlike(LICENSE_FILE_PATTERN)
        .alias("is_license_file"),
    )
    file_licenses = file_paths.join(
        detect_licenses(files, templates, min_cosine), "doc_id", "left"
    )
    declared = F.coalesce(
        "license", F.when(F.col("is_license_file"), UNRECOGNISED)
    ).alias("license")
    grant = F.when(
        declared.isNotNull(),
        F.struct(declared, "cosine", F.col("doc_id").alias("granted_by")),
    )
    file_licenses = materialize_and_clean_shuffles(
        file_licenses.select(
            "doc_id", "path", "folder", "is_license_file", grant.alias("own")
        ),
        "own-licenses",
    )

    origin = (
        F.when(F.isnotnull("own"), "own")
        .when(F.isnotnull("inherited"), "inherited")
        .otherwise("none")
    )
    return (
        join_skewed_to_aggregate(
            file_licenses, _resolve_inherited_licenses(file_licenses), "folder", "left"
        )
        .select(
            "doc_id",
            "path",
            F.coalesce("own", "inherited").alias("grant"),
            origin.alias("origin"),
        )
        .select("doc_id", "path", "grant.*", "origin")
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the grant from each distinct directory's nearest license file by joining on all of its ancestors."""
    priority = F.struct(F.zeroifnull("own.cosine"), F.bitwise_not("doc_id"))
    grants = files.where("is_license_file").groupBy(F.col("folder").alias("ancestor"))
    grants = grants.agg(F.max_by("own", priority).alias("grant"))
    ancestors = (
        files.select("folder")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.array_size("folder"))))
        .withColumn("ancestor", F.slice("folder", 1, F.col("depth")))
    )
    nearest_grant = F.max_by("grant", "depth").alias("inherited")
    return (
        join_skewed_to_aggregate(ancestors, grants, "ancestor")
        .groupBy("folder")
        .agg(nearest_grant)
    )


def _match_templates(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each notice's best-matching `license`, `cosine` similarity and `weight` (projection onto the template).

    Vectors are stored as sparse (term, weight) rows, so only shared terms are multiplied. The templates come from an
    in-memory argument on the driver, so they are small enough to broadcast.
    """
    num_licenses = templates.select("license").distinct().count()
    template_terms = _term_frequencies(templates, "wording")
    doc_frequencies = template_terms.groupBy("term").agg(
        F.count_distinct("license").alias("users")
    )

    def compute_tfidf(terms: DataFrame, *keys: str) -> DataFrame:
        weight = F.col("frequency") * F.log1p(
            num_licenses / F.coalesce("users", F.lit(1))
        )
        terms = terms.join(F.broadcast(doc_frequencies), "term", "left").withColumn(
            "weight", weight
        )
        norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(*keys)))
        return terms.select(
            *keys,
            "term",
            (F.col("weight") / norm).alias(f"in_{keys[0]}"),
            norm.alias(f"{keys[0]}_norm"),
        )

    term_weights = compute_tfidf(_term_frequencies(notices, "notice"), "notice")
    term_weights = term_weights.join(
        F.broadcast(compute_tfidf(template_terms, "wording", "license")), "term"
    )
    cosine = F.round(F.sum(F.col("in_notice") * F.col("in_wording")), 6).alias("cosine")
    scored = term_weights.groupBy("notice", "wording", "license").agg(
        cosine, F.max("notice_norm").alias("norm")
    )
    best_match = F.max(
        F.struct(
            "cosine",
            "license",
            F.round(F.col("cosine") * F.col("norm"), 6).alias("weight"),
        )
    )
    return (
        scored.where(_versions_match())
        .groupBy("notice")
        .agg(best_match.alias("best"))
        .select("notice", "best.*")
    )


def _versions_match() -> Column:
    """Check that `notice` contains the first version number in `wording`, if any.

    The version needs a separate check because it has little effect on cosine similarity.
    """
    notice, template = (
        F.concat(F.lit(" "), name, F.lit(" ")) for name in ("notice", "wording")
    )
    return notice.contains(F.regexp_extract(template, r" v?(\d+ )+", 0))


def _term_frequencies(df: DataFrame, text_col: str) -> DataFrame:
    def make_bigram(word: Column, index: Column) -> Column:
        return F.concat(word, F.lit(" "), F.get("words", index + 1))

    terms = F.explode(
        F.concat("words", F.array_compact(F.transform("words", make_bigram)))
    ).alias("term")
    occurrences = df.withColumn("words", F.split(text_col, " ")).select(
        *df.columns, terms
    )
    return occurrences.groupBy(*occurrences.columns).agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _hash_seed_ngrams(word_hashes: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    starts = get_ngram_starts(word_hashes, _SEED_WORDS)
    return starts, hash_phrases(
        word_hashes.values, starts.values, starts.values + _SEED_WORDS
    )


def _decode_word_span(words: WordSpans, start: int, end: int) -> str:
    spans = zip(words.starts[start:end], words.ends[start:end], strict=True)
    return b" ".join(
        words.folded[byte_start:byte_end].tobytes() for byte_start, byte_end in spans
    ).decode()


def _find_notices(batch: pa.RecordBatch, seeds: np.ndarray) -> Columns:
    """Extract each span of seed matches, both whole and per line, since two short notices may be adjacent."""
    words = split_normalized_words(batch["text"])
    starts, trigram_hashes = _hash_seed_ngrams(words.hashes())
    hits = starts.where(is_in(trigram_hashes, seeds))
    line_ends = np.flatnonzero(np.frombuffer(words.joined.data, np.uint8) == ord("\n"))
    first_lines, last_lines = (
        np.searchsorted(line_ends, words.starts[hits.values + offset])
        for offset in (0, _SEED_WORDS - 1)
    )
    is_single_line = first_lines == last_lines
    line_ids = (hits.owners + first_lines)[is_single_line]
    spans = {
        *_find_seed_spans(hits.values, hits.owners),
        *_find_seed_spans(hits.values[is_single_line], line_ids),
    }
    span_starts = np.array([start for start, _ in spans], np.int64)
    row_indices = np.searchsorted(words.bounds, span_starts, side="right") - 1
    notices = [_decode_word_span(words, *span) for span in spans]
    return (
        batch["doc_id"].to_numpy()[row_indices],
        span_starts - words.bounds[row_indices],
        notices,
    )


def _find_seed_spans(
    positions: np.ndarray, group_ids: np.ndarray
) -> list[tuple[int, int]]:
    """Merge nearby seed matches within each group (document or line) into half-open (start, end) word spans."""
    split_points = (
        np.flatnonzero(
            (np.diff(positions) > _SEED_WORDS + _MAX_GAP_WORDS)
            | (np.diff(group_ids) != 0)
        )
        + 1
    )
    return [
        (run[0], run[-1] + _SEED_WORDS)
        for run in np.split(positions, split_points)
        if len(run)
    ]
