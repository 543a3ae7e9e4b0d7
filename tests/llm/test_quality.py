import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
    words,
)
from tests.support import assert_rows_equal
from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets
from tillhouse.llm.attention import AttentionNetwork
from tillhouse.llm.quality import (
    PASSAGE_WORDS,
    classify,
    encode_passages,
    train_classifier,
)
from tillhouse.session import create_local_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1.0, 0.0, 1.0])
    bags = RaggedArray(rng.normal(size=(8, 5)), sizes_to_offsets([1, 4, 3]))
    network = AttentionNetwork.fit(bags, labels)
    for weights in network.weights.values():
        weights += rng.normal(0, 0.3, weights.shape)

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.forward(bags).scores)).mean()

    for name, gradient in network.gradients(bags, labels).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        initial_loss = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2, abs=1e-14
        )
        network.weights[name] -= perturbation


def test_features_are_independent_of_batching():
    texts = ["", "b b", "b " + generate_text(1, 130), " \n", "b"]
    batch_features = encode_passages(pa.array(texts))
    assert batch_features.sizes.tolist() == [1, 1, 3, 1, 1]
    for text, passages in zip(texts, batch_features, strict=True):
        assert np.array_equal(encode_passages(pa.array([text])).values, passages)


def test_attention_locates_low_quality_passage_using_only_document_labels(spark):
    def make_text(doc_id):
        passages = [
            words(10 * doc_id + passage_index, PASSAGE_WORDS)
            for passage_index in range(7)
        ]
        if doc_id % 2:
            passages[doc_id % 7] = [f"{word}$$" for word in passages[doc_id % 7]]
        return " ".join(word for passage in passages for word in passage)

    docs = create_documents_df(spark, [make_text(doc_id) for doc_id in range(300)])
    labels = create_local_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )
    scores = by_id(
        classify(
            docs, train_classifier(docs, labels, max_documents=180, max_passages=1000)
        )
    )
    held_out_ids = range(200, 300)
    assert [scores[doc_id].score < 0.5 for doc_id in held_out_ids] == [
        doc_id % 2 == 1 for doc_id in held_out_ids
    ]
    assert all(
        scores[doc_id].key_passage == doc_id % 7
        for doc_id in held_out_ids
        if doc_id % 2
    )


def test_training_uses_all_shards_and_is_independent_of_partitioning(spark):
    docs = create_documents_df(
        spark, [generate_text(doc_id, 60) for doc_id in range(6)]
    )
    test_features = encode_passages(pa.array(["any text"]))

    def train_and_score(train_df, low_quality_ids):
        labels = create_local_df(
            spark,
            [(doc_id, int(doc_id not in low_quality_ids)) for doc_id in range(6)],
            LABELS_SCHEMA,
        )
        return (
            train_classifier(train_df, labels, max_documents=2)
            .forward(test_features)
            .scores[0]
        )

    first_id, *_, last_id = (
        row.doc_id for row in docs.orderBy(F.xxhash64("doc_id")).collect()
    )
    baseline_score = pytest.approx(train_and_score(docs, {first_id}))
    assert train_and_score(docs.repartition(5), {first_id}) == baseline_score
    assert train_and_score(docs, {first_id, last_id}) != baseline_score


def test_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    label_rows = [
        (3, 1),
        (3, 1),
        (5, 0),
        (5, 1),
        (7, 0),
        (0, None),
        (2, 9),
        (None, 1),
        (404, 0),
    ]
    labels = create_local_df(spark, label_rows, LABELS_SCHEMA)
    scores = by_id(
        classify(
            docs,
            train_classifier(
                docs, labels.selectExpr("*", "'clash' AS text", "0 AS label")
            ),
        )
    )
    assert scores.keys() == EDGE_CASE_TEXTS.keys()
    assert all(0 <= row.score <= 1 for row in scores.values())
    assert scores[7].score < 0.5 < scores[3].score == pytest.approx(scores[4].score)
    assert scores[-5].score == pytest.approx(scores[0].score)


def test_empty_input(spark):
    untrained_network = train_classifier(
        create_documents_df(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert classify(create_documents_df(spark, []), untrained_network).collect() == []
    assert_rows_equal(
        classify(create_documents_df(spark, ["any text"]), untrained_network).select(
            "score"
        ),
        [(0.5,)],
    )
