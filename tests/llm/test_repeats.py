from collections import defaultdict
from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
    split,
)
from tests.support import assert_rows_equal
from tillhouse.llm.repeats import (
    find_long_factors,
    remove_repeats,
    remove_repeats_in_place,
)


def assert_matches_brute_force(
    result_df, texts: dict, width: int, keep_first: bool = False
) -> None:
    words = {doc_id: split(text) for doc_id, text in sorted(texts.items())}
    window_positions = defaultdict(list)
    for doc_id, doc_words in words.items():
        for start in range(len(doc_words) - width + 1):
            window_positions[tuple(doc_words[start : start + width])].append(
                (doc_id, start)
            )
    repeats = [
        pos
        for positions in window_positions.values()
        if len(positions) > 1
        for pos in positions[keep_first:]
    ]
    removed = {
        (doc_id, start + offset) for doc_id, start in repeats for offset in range(width)
    }

    rows = by_id(result_df)
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        expected_words = [
            word
            for pos, word in enumerate(words[doc_id])
            if (doc_id, pos) not in removed
        ]
        assert (split(row.text), row.n_words) == (expected_words, len(words[doc_id]))
        assert (
            row.n_removed
            == row.n_words - len(expected_words)
            == sum(span.length for span in row.spans)
        )


def generate_repetitive_texts() -> dict[int, str]:
    """Generate texts from a small vocabulary so that repeats overlap and end at every possible offset."""
    rng = Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(60)]
    texts += [
        f"{generate_text(seed, seed % 9)} {generate_text(0, 11 + seed % 4)} {generate_text(-seed, 15)}"
        for seed in range(1, 40)
    ]
    return dict(
        enumerate(
            [
                *texts,
                "c " * 12,
                "d " * 13,
                "e f g " * 30,
                generate_text(77, 12),
                generate_text(77, 12).upper(),
            ]
        )
    )


@pytest.mark.parametrize(
    ("keep_first", "crowded_blocks"), [(False, 2000), (False, 3), (True, 20)]
)
def test_remove_repeats_matches_brute_force(spark, keep_first, crowded_blocks):
    texts = generate_repetitive_texts()
    result_df = remove_repeats(
        create_documents_df(spark, texts), 12, keep_first, crowded_blocks
    )
    assert_matches_brute_force(result_df, texts, 12, keep_first)


@pytest.mark.parametrize("partitions", [1, 13])
def test_keeps_first_occurrence_regardless_of_partitioning(spark, partitions):
    texts = generate_repetitive_texts() | dict.fromkeys(
        range(200, 260), generate_text(5, 40)
    )
    docs_df = (
        create_documents_df(spark, texts)
        .repartition(partitions)
        .sortWithinPartitions("doc_id", ascending=False)
    )
    assert_matches_brute_force(
        remove_repeats(docs_df, 12, True, 5), texts, 12, keep_first=True
    )


def test_detects_repeat_across_factor_boundary(spark):
    words = generate_text(1, 60).split()
    texts = {
        0: " ".join(words[:40]),
        1: " ".join(words[20:55]),
        2: " ".join(words),
        3: " ".join(words[26:]),
    }
    result_df = remove_repeats(create_documents_df(spark, texts), 35)
    assert_rows_equal(
        result_df.select("doc_id", "n_removed"), [(0, 40), (1, 35), (2, 55), (3, 0)]
    )


@pytest.mark.parametrize("crowded_blocks", [2000, 3])
def test_every_factor_matches_an_earlier_passage(spark, crowded_blocks):
    texts = generate_repetitive_texts()
    factors = find_long_factors(
        create_documents_df(spark, texts), 12, crowded_blocks
    ).collect()
    assert max(factor.length for factor in factors) > 12
    for doc_id, start, length, source_id, source_start in factors:
        factor_words = split(texts[doc_id])[start : start + length]
        assert len(factor_words) == length >= 12
        assert (
            factor_words
            == split(texts[source_id])[source_start : source_start + length]
        )
        assert (source_id, source_start) < (doc_id, start)


def test_factor_prefers_longest_match_over_first_match(spark):
    words = generate_text(1, 80).split()
    prefixes = [" ".join(words[:end]) for end in range(35, 80)]

    def get_last_doc_factors(texts: list[str]) -> list[tuple[int, int]]:
        factors_df = find_long_factors(
            create_documents_df(spark, [*texts, " ".join(words)]), 35
        ).where(f"doc_id = {len(texts)}")
        return sorted(factors_df.select("start", "length").collect())

    assert get_last_doc_factors(prefixes) == get_last_doc_factors(prefixes[-1:])


def test_passage_shared_by_all_documents_is_not_split_into_single_windows(spark):
    texts = {
        n: f"{generate_text(n, 30)} {generate_text(0, 60)} {generate_text(1000 + n, 30)}"
        for n in range(1, 401)
    }
    unsplit_count, split_count = (
        find_long_factors(create_documents_df(spark, texts), 35, threshold).count()
        for threshold in (2000, 100)
    )
    assert split_count < 1.2 * unsplit_count
    assert_matches_brute_force(
        remove_repeats(create_documents_df(spark, texts), 35, True, 100),
        texts,
        35,
        keep_first=True,
    )


def test_in_place_removal_preserves_whitespace_and_other_columns(spark):
    docs_df = create_documents_df(
        spark, ["Né  ici\n a b\tc\nlà\n", "a b c", None, ""]
    ).selectExpr("7 AS rest", "text", "doc_id")
    result_df = remove_repeats_in_place(docs_df, 3)
    assert result_df.dtypes == docs_df.dtypes
    assert_rows_equal(result_df, [(7, "Né  ici\n là\n", 0), (7, None, 2), (7, "", 3)])


def test_edge_case_rows(spark):
    assert_matches_brute_force(
        remove_repeats(create_edge_case_documents(spark), 35), EDGE_CASE_TEXTS, 35
    )


def test_empty_input(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
