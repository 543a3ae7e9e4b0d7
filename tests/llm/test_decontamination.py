from functools import cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    create_edge_case_documents,
    generate_text,
    words,
)
from tests.support import assert_rows_equal
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    LeakRules,
    RetrievalConfig,
    common_subsequence,
    find_leaks,
    flag_contaminated,
)
from tillhouse.llm.latent_space import (
    NUM_TERMS,
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_idf,
    hashes_to_terms,
)
from tillhouse.llm.words import split_normalized_words
from tillhouse.session import create_local_df

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_bit_parallel_lcs_matches_recursive_reference(item, span):
    @cache
    def lcs_length(i, j):
        if i == len(item) or j == len(span):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if item[i] == span[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    assert common_subsequence(item, span) == lcs_length(0, 0)


def test_distributed_svd_finds_top_singular_values(spark):
    texts = [
        replace_random_words(generate_text(topic, 32), 4, seed)
        for topic in range(6)
        for seed in range(10 + 4 * topic)
    ]
    passages = Passages.cut(split_normalized_words(pa.array(texts)).hashes())
    idf, count = compute_idf(create_documents_df(spark, texts))
    passages_df = create_local_df(
        spark,
        [(terms.tolist(), 1.0) for terms in passages.terms],
        "terms array<int>, weight double",
    )
    space = fit_latent_space(passages_df.repartition(3), idf, rank=6, power_steps=3)

    matrix = (
        np.array(
            [np.bincount(terms, minlength=NUM_TERMS + 1) for terms in passages.terms]
        )
        * idf
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    assert count == len(texts)
    assert np.allclose(
        np.linalg.norm(space.embed(passages), axis=0),
        np.linalg.svdvals(matrix)[:6],
        rtol=1e-3,
    )


def assert_fitted_on_every_passage(spark, monkeypatch, search_fn):
    """Assert that the fit recovers the full corpus's singular values, which is exact as only five of the 24,003 passages are distinct."""
    item, fitted_spaces = generate_text(0, 32), []
    texts = [
        f"{generate_text(1, 16)} " * 21_001,
        f"{generate_text(2, 16)} " * 3_001,
        generate_text(3, 40),
        "",
        generate_text(4, 5),
    ]

    def fit_spy(*args):
        fitted_spaces.append(fit_latent_space(*args))
        return fitted_spaces[-1]

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_spy)
    search_fn(
        create_documents_df(spark, texts),
        create_documents_df(spark, [item]).toDF("item_id", "text"),
    )

    (space,), passages = fitted_spaces, Passages.cut(
        split_normalized_words(pa.array([item, *texts])).hashes()
    )
    weights = np.where(passages.rows == 0, 1, 24_003**-0.5)
    unique_passages, first_indices, counts = np.unique(
        passages.terms, axis=0, return_index=True, return_counts=True
    )
    matrix = (
        np.array(
            [np.bincount(terms, minlength=NUM_TERMS + 1) for terms in unique_passages]
        )
        * space.idf
    )
    matrix *= (
        weights[first_indices] * np.sqrt(counts) / np.linalg.norm(matrix, axis=1)
    )[:, None]
    singular_values = np.linalg.norm(space.embed(passages) * weights[:, None], axis=0)
    assert np.allclose(singular_values[:6], np.linalg.svdvals(matrix), rtol=1e-3)


def test_fits_latent_space_on_all_passages_in_large_corpus(spark, monkeypatch):
    assert_fitted_on_every_passage(spark, monkeypatch, find_leaks)


def test_flags_only_copies_quotes_and_paraphrases_with_answers(spark):
    question = words(1, 40)
    paraphrase = " ".join(
        f"other{position}" if position % 5 in (1, 3) else word
        for position, word in enumerate(question)
    )
    snippets = [
        " ".join(question),
        ", ".join(question).upper(),
        " ".join(question[10:28]),
        f"{paraphrase} so forty two",
        paraphrase,
        " ".join(sorted(question)),
        " ".join(question[:8]) + " forty two",
    ]
    texts = [
        f"{generate_text(10 + n, 100 + n)} {snippet} {generate_text(30 + n, 90)}"
        for n, snippet in enumerate(snippets)
    ]
    docs = create_documents_df(spark, texts)
    benchmark = create_local_df(
        spark,
        [(7, " ".join(question), "Forty-two")],
        "item_id long, text string, answer string",
    )
    leaks = find_leaks(docs, benchmark).select(
        "doc_id", "item_id", "has_quote", "has_answer"
    )
    assert_rows_equal(
        leaks,
        [
            (0, 7, True, False),
            (1, 7, True, False),
            (2, 7, True, False),
            (3, 7, False, True),
        ],
    )


def test_recall_with_more_items_than_dimensions_and_multiple_blocks(spark):
    items = [generate_text(1000 + item_id, 15 + item_id % 50) for item_id in range(900)]
    texts = [
        f"{generate_text(n, 50 + n % 17)} {replace_random_words(items[3 * n], 1, n)} {generate_text(-n - 5000, 70)}"
        for n in range(300)
    ]
    docs = create_documents_df(
        spark, texts + [generate_text(2000 + n, 300) for n in range(300)]
    )
    leaks = find_leaks(
        docs,
        create_documents_df(spark, items).toDF("item_id", "text"),
        retrieval=RetrievalConfig(block_bytes=200_000),
    )
    assert_rows_equal(
        leaks.select("doc_id", "item_id"), [(n, 3 * n) for n in range(300)]
    )


def brute_force_search(texts, items, rules):
    """Return the matches from a single task that treats every passage as a candidate for every item."""
    counts = np.bincount(
        hashes_to_terms(split_normalized_words(pa.array(texts)).hashes().values),
        minlength=NUM_TERMS + 1,
    )
    idf = np.log1p(counts.sum() / (counts + 1)).astype(np.float32)
    benchmark = pa.table(
        {"item_id": range(len(items)), "text": items, "answer": [""] * len(items)}
    )
    block = decontamination._ItemBlock.embed(
        benchmark, LatentSpace(idf, idf[:, None]), min_cosine=0
    )
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    return sorted(
        zip(
            *decontamination._search_batch(batch, SimpleNamespace(value=block), rules),
            strict=True,
        )
    )


def test_prefilter_skips_lcs_for_candidates_with_low_word_overlap(monkeypatch):
    items = [generate_text(item_id, 30) for item_id in range(20)]
    lcs_calls = []

    def lcs_spy(item, span):
        lcs_calls.append(item)
        return common_subsequence(item, span)

    monkeypatch.setattr(decontamination, "common_subsequence", lcs_spy)
    matches = brute_force_search(
        [items[7], *(generate_text(100 + n, 300) for n in range(30))],
        items,
        LeakRules(),
    )
    assert [match[:2] for match in matches] == [(0, 7)]
    assert len(lcs_calls) < 100


@pytest.mark.parametrize(
    "rules",
    [LeakRules(), LeakRules(0.3, 0.9, 30), LeakRules(1, 1, 4, 1), LeakRules(1, 1, 1)],
)
def test_prefilter_has_no_false_negatives(monkeypatch, rules):
    items = [
        "",
        "so so " * 9,
        *(generate_text(size, size) for size in (3, 8, 13, 14, 33, 90)),
    ]
    texts = [
        replace_random_words(item, num_edits, num_edits)
        for item in items[3:]
        for num_edits in range(0, len(item.split()), 3)
    ]
    texts += [
        " ".join(item.split()[-size:]) for item in items for size in (1, 3, 4, 12, 13)
    ]
    texts += [
        f"{generate_text(200 + n, n)} {text} {generate_text(400 + n, 50)}"
        for n, text in enumerate(texts)
    ]
    prefiltered_matches = brute_force_search(texts, items, rules)
    monkeypatch.setattr(
        decontamination._ItemBlock,
        "may_leak",
        lambda block, rows, *_: np.ones(len(rows), bool),
    )
    assert prefiltered_matches and prefiltered_matches == brute_force_search(
        texts, items, rules
    )


def test_edge_case_rows(spark):
    tail = " ".join(EDGE_CASE_TEXTS[2**62].split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "One"),
        (4, tail),
        (4, tail),
        (None, EDGE_CASE_TEXTS[5]),
        (6, EDGE_CASE_TEXTS[3]),
    ]
    benchmark = create_local_df(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id", "2 AS weight"
    )
    expected_leaks = {2**62: [4], 5: [], 3: [6], 4: [6]}
    flags = flag_contaminated(create_edge_case_documents(spark), benchmark)
    assert_rows_equal(
        flags,
        [
            (
                doc_id,
                doc_id in expected_leaks,
                expected_leaks.get(doc_id, []),
                float(doc_id in expected_leaks),
            )
            for doc_id in EDGE_CASE_TEXTS
        ],
    )


def test_empty_input(spark):
    non_empty_df = create_documents_df(spark, [generate_text(1, 30)])
    empty_df = create_documents_df(spark, [])
    assert (
        flag_contaminated(empty_df, non_empty_df.toDF("item_id", "text")).collect()
        == []
    )
    assert_rows_equal(
        flag_contaminated(non_empty_df, empty_df.toDF("item_id", "text")),
        [(0, False, [], 0.0)],
    )
