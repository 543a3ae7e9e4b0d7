import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    lower,
    create_edge_case_documents,
    generate_text,
    split,
)
from tests.support import assert_rows_equal
from tillhouse.llm.language_models import PPMModel, UnigramModel, score_texts


def build_reference_ppm(train_texts: list, order: int):
    """Train a reference byte-level PPM model and return a function that computes a text's log10 probability."""

    def count_ngrams(text):
        padded = b"\n" * order + " ".join(split(lower(text))).encode() + b"\n"
        return Counter(
            (padded[position - order : position], padded[position])
            for position in range(order, len(padded))
        )

    counts_by_context = defaultdict(Counter)
    for text in train_texts:
        for (context, symbol), frequency in count_ngrams(text).items():
            for backoff in range(order + 1):
                counts_by_context[context[backoff:]][symbol] += frequency

    def compute_probability(context, symbol):
        escape_probability, excluded = 1.0, set()
        for backoff in range(order + 1):
            counts = {
                candidate: count
                for candidate, count in counts_by_context[context[backoff:]].items()
                if candidate not in excluded
            }
            if symbol in counts:
                return (
                    escape_probability * (counts[symbol] - 0.5) / sum(counts.values())
                )
            if counts:
                escape_probability *= len(counts) / 2 / sum(counts.values())
            excluded |= counts.keys()
        return escape_probability / (256 - len(excluded))

    return lambda text: sum(
        frequency * math.log10(compute_probability(*ngram))
        for ngram, frequency in count_ngrams(text).items()
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_scores_match_reference_ppm(spark, order):
    train_texts = [generate_text(seed, 80) for seed in range(10)] + [
        "Abracadabra  abracadabra",
        None,
    ]
    texts = [*train_texts, generate_text(50, 80), "QZ 漢字 ~", "abracadabr"]
    scores = score_texts(
        create_documents_df(spark, texts),
        PPMModel.train(create_documents_df(spark, train_texts), order),
    )
    reference_scorer = build_reference_ppm(train_texts, order)
    assert_rows_equal(
        scores.select("doc_id", "score"),
        [(doc_id, reference_scorer(text)) for doc_id, text in enumerate(texts)],
    )


def test_probabilities_sum_to_one_for_each_context(spark):
    model = PPMModel.train(
        create_documents_df(spark, ["abracadabra", "barbara"]), order=2
    )
    contexts = [
        int.from_bytes(context, "big")
        for context in (b"ab", b"ra", b"za", b"zz", b"\n\n")
    ]
    ngrams_df = spark.range(256).select(
        "id", F.explode(F.lit(contexts)).alias("context")
    )
    scored_df = model.with_log_probability(
        ngrams_df.selectExpr("context", "context * 256 + id AS key")
    )
    assert_rows_equal(
        scored_df.groupBy("context").agg(F.sum(F.pow(10.0, "score"))),
        [(context, 1.0) for context in contexts],
    )


def test_unseen_text_has_fewer_bits_per_symbol_than_noise(spark):
    model = PPMModel.train(
        create_documents_df(spark, [generate_text(seed, 500) for seed in range(20)]),
        order=3,
    )
    scores = by_id(
        score_texts(
            create_documents_df(
                spark, [generate_text(99, 100), "".join(sorted(generate_text(99, 100)))]
            ),
            model,
        )
    )
    assert (
        scores[0].bits / scores[0].n_symbols < 4 < scores[1].bits / scores[1].n_symbols
    )


def test_edge_case_rows_with_unigram_baseline(spark):
    docs = create_edge_case_documents(spark)
    train_df = docs.where("doc_id < 6")
    train_texts = [text for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id < 6]
    scores = score_texts(
        docs, PPMModel.train(train_df, 2), UnigramModel.train(train_df)
    )

    counts = Counter(
        token for text in train_texts for token in [*split(lower(text)), None]
    )
    reference_scorer = build_reference_ppm(train_texts, 2)
    expected = []
    for doc_id, text in EDGE_CASE_TEXTS.items():
        token_frequencies = [counts[token] for token in [*split(lower(text)), None]]
        base_score = sum(math.log10(count + 1) for count in token_frequencies) - len(
            token_frequencies
        ) * math.log10(counts.total() + len(counts) + 1)
        expected.append(
            (
                doc_id,
                len(token_frequencies),
                sum(map(bool, token_frequencies)),
                base_score,
                reference_scorer(text),
            )
        )
    assert_rows_equal(
        scores.select("doc_id", "n_tokens", "n_known", "base_score", "score"), expected
    )


def test_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    model = PPMModel.train(empty_df)
    baseline = UnigramModel.train(empty_df)
    assert score_texts(empty_df, model, baseline).collect() == []
    assert_rows_equal(
        score_texts(create_documents_df(spark, ["ab"]), model, baseline).select(
            "bits", "base_score"
        ),
        [(24.0, 0.0)],
    )
