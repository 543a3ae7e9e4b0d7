"""Small test corpora. All words and texts are synthetic."""

import re
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import create_local_df

COMMON_WORDS = ["the", "of", "and", "to", "a", "in", "is", "that"]
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = [
    "score",
    "count",
    "shard",
    "size",
    "start",
    "kept",
    "row",
    "rest",
    "key",
    "ids",
    "license",
    "a.b",
]


def words(seed: int, num_words: int) -> list[str]:
    """Generate random words, of which about a third are stop words and the rest rarely repeat."""
    rng = Random(seed)

    def make_word() -> str:
        syllables = (
            rng.choice("bdfgklmnprstv") + rng.choice("aeioué")
            for _ in range(rng.randint(2, 5))
        )
        return rng.choice(COMMON_WORDS) if rng.random() < 1 / 3 else "".join(syllables)

    return [make_word() for _ in range(num_words)]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    tokens = text.split()
    for position in Random(seed).sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Sequence[str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_local_df(spark, rows, "doc_id long, text string").repartition(2)


# Expected text by id once operators deduplicate `create_edge_case_documents` and drop its null id.
EDGE_CASE_TEXTS = {
    -5: None,
    0: "",
    1: " \t\r\n ",
    2: "One",
    3: generate_text(1, 60),
    4: generate_text(1, 60),
    5: "z " + generate_text(2, 40),
    6: "ÉTÉ été 漢字\x00\x1f 🙂\vfin\f.",
    7: "x" * 30_000,
    2**62: generate_text(3, 120_000),
}


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return `EDGE_CASE_TEXTS` plus a duplicate row, a duplicate id, a null id and columns with conflicting names."""
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (3, EDGE_CASE_TEXTS[3]),
        (5, "a lesser text"),
        (5, None),
        (None, generate_text(4, 50)),
    ]
    docs = create_local_df(spark, rows, "doc_id long, text string")
    return docs.select(
        "*", *[F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS]
    )


def brute_force_components(sets: Mapping[int, set], threshold: str) -> dict[int, int]:
    """Map each id to the lowest id in its connected component, using all-pairs Jaccard similarity."""
    component_ids = {doc_id: doc_id for doc_id in sets}
    for left_id, right_id in combinations(sets, 2):
        intersection_size = len(sets[left_id] & sets[right_id])
        union_size = len(sets[left_id] | sets[right_id])
        if intersection_size and intersection_size >= Fraction(threshold) * union_size:
            min_root, max_root = sorted(
                [component_ids[left_id], component_ids[right_id]]
            )
            component_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_ids.items()
            }
    return component_ids


def by_id(rows: DataFrame | Iterable) -> dict:
    """Index rows by their first column, which must be unique."""
    rows = rows.collect() if isinstance(rows, DataFrame) else list(rows)
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
