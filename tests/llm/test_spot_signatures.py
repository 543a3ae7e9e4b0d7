import base64

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    brute_force_components,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from tillhouse.llm.spot_signatures import (
    SpotSigner,
    fingerprint_texts,
    find_spot_duplicates,
)
from tillhouse.session import create_local_df

SIGNER = SpotSigner.from_words(COMMON_WORDS)


def plain_signatures(text: str, distance: int = 1, chain_length: int = 2) -> set[tuple]:
    words = text.lower().split()
    anchor_positions = {
        0,
        *(pos for pos, word in enumerate(words) if word in COMMON_WORDS),
    }
    anchor_positions = (
        anchor_positions if set(words) & set(COMMON_WORDS) else range(len(words))
    )

    def build_chain(anchor_pos):
        content_words = [
            word for word in words[anchor_pos + 1 :] if word not in COMMON_WORDS
        ]
        return (
            words[anchor_pos],
            *content_words[distance - 1 :: distance][:chain_length],
        )

    return set(map(build_chain, anchor_positions))


@pytest.mark.parametrize("chain", [{}, {"distance": 2, "chain_length": 3}])
def test_similarity_equals_jaccard_index_of_signatures(spark, chain):
    pairs = [
        (generate_text(n, 80), replace_random_words(generate_text(n, 80), n, n))
        for n in range(20)
    ] + [("x y z", "x y w"), ("the", "the of")]
    pairs_df = create_local_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id long, text string, copy string",
    )
    result_df = fingerprint_texts(
        pairs_df, SpotSigner.from_words(COMMON_WORDS, **chain), ["copy"]
    )
    for (_, fingerprint, _, similarity), pair in zip(
        collect_sorted_rows(result_df), pairs, strict=True
    ):
        first, second = (plain_signatures(text, **chain) for text in pair)
        assert len(base64.b64decode(fingerprint)) == 8 * len(first)
        assert similarity == len(first & second) / len(first | second)


def test_fingerprint_ignores_trailing_navigation_menu():
    article = f"{generate_text(1, 100)} closing words"
    first, second = SIGNER.sign(
        pa.array([article, f"{article.upper()} | Home | Contact | Imprint"])
    )
    assert np.array_equal(first, second)


def test_anchors_are_most_frequent_corpus_words(spark):
    signer = SpotSigner.from_corpus(
        create_documents_df(spark, [generate_text(n, 200) for n in range(10)]),
        len(COMMON_WORDS),
    )
    assert set(signer.anchors) == set(SIGNER.anchors)


def test_length_and_frequency_pruning_has_no_false_negatives(spark):
    texts = [
        replace_random_words(generate_text(n % 3, 60 + 4 * (n % 20)), n % 7, n)
        for n in range(90)
    ]
    signatures = dict(enumerate(map(plain_signatures, texts)))
    component_ids = brute_force_components(signatures, "0.8")
    assert 3 < len(set(component_ids.values())) < 80
    assert_rows_equal(
        find_spot_duplicates(create_documents_df(spark, texts), SIGNER),
        [(n, len(signatures[n]), component_ids[n]) for n in signatures],
    )


def test_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    fingerprint_rows = fingerprint_texts(
        docs_df.selectExpr("*", "1 AS fingerprint", "text AS same"), SIGNER, ["same"]
    ).collect()
    assert len(fingerprint_rows) == docs_df.count()
    assert all(
        (row.same_fingerprint, row.near_same, row.score)
        == (row.fingerprint, 1, "clash")
        for row in fingerprint_rows
    )
    assert {row.doc_id for row in fingerprint_rows if not row.fingerprint} == {
        -5,
        0,
        1,
        5,
    }
    classes_df = find_spot_duplicates(docs_df, SIGNER).select("doc_id", "class_id")
    assert_rows_equal(
        classes_df,
        [(doc_id, 3 if doc_id == 4 else doc_id) for doc_id in EDGE_CASE_TEXTS],
    )


def test_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    signer = SpotSigner.from_corpus(empty_df)
    assert (
        fingerprint_texts(empty_df, signer).collect()
        == find_spot_duplicates(empty_df, signer).collect()
        == []
    )
