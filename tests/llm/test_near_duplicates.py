import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    lower,
    brute_force_components,
    create_edge_case_documents,
    generate_text,
    split,
)
from tests.support import assert_rows_equal
from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets, hash64
from tillhouse.llm.linking import group_similar
from tillhouse.llm.near_duplicates import (
    choose_rows_per_band,
    find_near_duplicates,
    super_minhash,
)
from tillhouse.session import create_local_df


def expected_groups(texts: dict, width: int, threshold: str) -> list[tuple]:
    def get_shingles(text):
        words = split(lower(text))
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    component_ids = brute_force_components(shingle_sets, threshold)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    ]


def to_hashed_sets(rows: list) -> RaggedArray:
    return RaggedArray(
        hash64(np.concatenate(rows)), sizes_to_offsets([len(row) for row in rows])
    )


def test_early_stopping_matches_full_permutation_signature():
    length = 16
    sets = to_hashed_sets(
        [np.arange(size) + 1000 * size for size in (1, 2, 5, 30, 400)]
    )
    for elements, signature in zip(sets, super_minhash(sets, length), strict=True):
        min_hashes = [2**64] * length
        for element in elements:
            permutation = list(range(length))
            for rank in range(length):
                hash_value = int(hash64(np.array([element]), rank)[0])
                swap_index = rank + ((hash_value & 0xFFFFFF) * (length - rank) >> 24)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                min_hashes[permutation[rank]] = min(
                    min_hashes[permutation[rank]], rank << 40 | hash_value >> 24
                )
        assert signature.tolist() == min_hashes


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    pairs = [
        np.arange(30) + shift + 100 * trial
        for trial in range(2000)
        for shift in (0, 10)
    ]
    signatures = super_minhash(to_hashed_sets(pairs))
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / 128


def test_lower_thresholds_use_fewer_rows_per_band():
    assert [
        choose_rows_per_band(threshold) for threshold in (0.05, 0.8, 0.85, 1.0)
    ] == [1, 4, 5, 128]


@pytest.mark.parametrize(
    ("width", "threshold", "block_items"), [(5, "0.8", 2**18), (3, "0.85", 2**14)]
)
def test_groups_match_brute_force(spark, width, threshold, block_items):
    edit_chain = [generate_text(1, 200)]
    for step in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, step))
    near_threshold_texts = [
        replace_random_words(generate_text(2, 150), seed % 6, seed)
        for seed in range(70)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 60)} {generate_text(100 + seed, 25)}" for seed in range(50)
    ]
    texts = dict(
        enumerate(
            [
                *near_threshold_texts,
                *reversed(edit_chain),
                *shared_prefix_texts,
                edit_chain[0].upper(),
                *[edit_chain[4]] * 30,
            ]
        )
    )
    groups = find_near_duplicates(
        create_documents_df(spark, texts), width, float(threshold), block_items
    )
    assert_rows_equal(groups, expected_groups(texts, width, threshold))


def test_finds_isolated_pairs_in_large_bucket_at_exact_threshold(spark):
    sizes = [17, 20, 16, 19] * 10
    sets = {
        doc_id: [100 * (doc_id // 2) + item for item in range(size)]
        for doc_id, size in enumerate(sizes)
    }
    rows = [
        (doc_id, len(items), bytes([doc_id]), [7], items)
        for doc_id, items in sets.items()
    ]
    profiles = create_local_df(
        spark,
        rows,
        "doc_id long, size long, digest binary, buckets array<long>, items array<long>",
    )
    groups = group_similar(
        profiles, lambda _: profiles.select("doc_id", "items"), 0.85, block_items=2**12
    )
    component_ids = brute_force_components(
        {doc_id: set(items) for doc_id, items in sets.items()}, "0.85"
    )
    assert len(set(component_ids.values())) == 30
    assert_rows_equal(groups.select("doc_id", "component_id"), component_ids.items())


def test_edge_case_rows(spark):
    assert_rows_equal(
        find_near_duplicates(create_edge_case_documents(spark)),
        expected_groups(EDGE_CASE_TEXTS, 5, "0.8"),
    )


def test_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
