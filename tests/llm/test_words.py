import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower,
    create_edge_case_documents,
    split,
)
from tests.support import assert_rows_equal
from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets
from tillhouse.llm.corpus import split_batches, prepare_texts
from tillhouse.llm.words import (
    split_lowercase_words,
    hash_phrases,
    split_normalized_words,
    split_words,
)

TEXTS = st.lists(st.text("abAÉé \n\t\x00\x1c .", max_size=40), max_size=6)


def assert_hashes_match_words(hashes: RaggedArray, expected: list[list[str]]) -> None:
    assert hashes.sizes.tolist() == [len(words) for words in expected]
    flat_words = [word for words in expected for word in words]
    assert (
        len(set(flat_words))
        == len(set(hashes.values))
        == len(set(zip(flat_words, hashes.values, strict=True)))
    )


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_only_for_identical_words(texts):
    batch = pa.array(texts, pa.string())
    assert_hashes_match_words(
        split_words(batch).hashes(), [split(text) for text in texts]
    )
    assert_hashes_match_words(
        split_lowercase_words(batch).hashes(), [split(lower(text)) for text in texts]
    )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    words = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "a" * 40,
        "a" * 39 + "b",
        "a" * 40 + "\x00",
    ]
    assert_hashes_match_words(
        split_words(pa.array([" ".join(words * 2)])).hashes(), [words * 2]
    )


def test_normalized_words_ignore_case_and_punctuation():
    first, second = split_normalized_words(
        pa.array(["«Été», DIT-il… “oui”!", "été dit il oui"])
    ).hashes()
    assert first.tolist() == second.tolist()


def test_phrase_hash_does_not_depend_on_position():
    word_hashes = split_words(pa.array(["a b c a b c b a"])).hashes().values
    starts = np.arange(7)
    bigram_hashes = RaggedArray(
        hash_phrases(word_hashes, starts, starts + 2), np.array([0, 7])
    )
    assert_hashes_match_words(
        bigram_hashes, [["ab", "bc", "ca", "ab", "bc", "cb", "ba"]]
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=5), max_size=5))
def test_ragged_array_sums_and_deduplicates_per_row(rows):
    ragged_array = RaggedArray(
        np.array([value for row in rows for value in row], np.int64),
        sizes_to_offsets([len(row) for row in rows]),
    )
    assert ragged_array.sums(ragged_array.values).tolist() == [sum(row) for row in rows]
    assert [row.tolist() for row in ragged_array.distinct()] == [
        sorted(set(row)) for row in rows
    ]


def test_batches_are_split_at_row_boundaries():
    batch = pa.record_batch({"text": ["a" * 100, "", "b" * 1000, "c", "d"]})
    assert [chunk["text"].to_pylist() for chunk in split_batches([batch], 500)] == [
        ["a" * 100, "", "b" * 1000],
        ["c", "d"],
    ]


def test_edge_case_rows_yield_one_text_per_id(spark):
    assert_rows_equal(
        prepare_texts(create_edge_case_documents(spark)),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_TEXTS.items()],
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    corrupted_df = create_documents_df(spark, [""]).selectExpr(
        "doc_id", "CAST(X'61FF' AS string) AS text"
    )
    assert_rows_equal(prepare_texts(corrupted_df), [(0, "a�")])
