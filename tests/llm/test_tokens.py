import os
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer, normalizers

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows, session_settings
from tillhouse.llm.packing import (
    assemble_sequences,
    balance_steps,
    pack_documents,
    pack_tiers,
)
from tillhouse.llm.token_store import read_tokens, token_offsets, write_tokens
from tillhouse.llm.tokens import Encoder, WordCache

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
CHARACTERS = "aZ7.'<| \n\t\r\x00\x1c\x85\xa0\u2003\u3000\u0301\u0338Σéṡ«漢🙂"
PARTS = [*CHARACTERS, "  ", "'s", " the", "<|endoftext|>", "\x01z", "|\x02"]
TEXTS = st.lists(st.lists(st.sampled_from(PARTS), max_size=14).map("".join), max_size=5)


@cache
def tokenizer(name: str) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


@cache
def tiny_cache(name: str) -> WordCache:
    return WordCache(tokenizer(name).to_str(), words=16, ids=64)


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_word_cache_matches_reference_tokenizer_on_overflow(name, texts):
    encoded = tiny_cache(name).encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in encoded] == [
        reference_token_ids(name, text) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    prefix_tokenizer = Tokenizer.from_str(tokenizer(BYTE_LEVEL).to_str())
    prefix_tokenizer.normalizer = normalizers.Prepend("#")
    encoded = WordCache(prefix_tokenizer.to_str(), words=16).encode(pa.array(["a b c"]))
    assert encoded.values.tolist() == prefix_tokenizer.encode("a b c").ids


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), max_size=40))
def test_packs_each_token_once_with_at_most_one_padded_sequence(lengths):
    tiers = pack_tiers(lengths, [4, 8, 32])
    segments = [
        segment
        for sequences in tiers.values()
        for sequence in sequences
        for segment in sequence
    ]
    packed_positions = sorted(
        (row, start + offset)
        for length, row, start in segments
        for offset in range(length)
    )
    assert packed_positions == [
        (row, pos) for row, length in enumerate(lengths) for pos in range(length)
    ]
    pad_lengths = [
        size - sum(segment.length for segment in sequence)
        for size in tiers
        for sequence in tiers[size]
    ]
    assert min(pad_lengths, default=0) >= 0
    assert sum(map(bool, pad_lengths)) <= 1


def test_fills_gaps_from_shorter_tiers_before_splitting_documents():
    tiers = pack_tiers([20, 7, 5, 6, 2, 3, 1], [4, 8, 32])
    lengths = {
        size: [[segment.length for segment in sequence] for sequence in tier]
        for size, tier in tiers.items()
    }
    assert lengths == {32: [[20, 7, 5]], 8: [[6, 2]], 4: [[3, 1]]}


def test_attention_cost_is_balanced_across_ranks_within_a_step():
    sequences = pack_tiers([8, 8, 4, 4, 4, 4], [8])[8]
    (step,) = balance_steps(sequences, ranks=2, per_rank=2)
    cost_by_rank = Counter()
    for rank, sequence in step:
        cost_by_rank[rank] += sum(segment.length**2 for segment in sequence)
    assert cost_by_rank == {0: 96, 1: 96}


def test_edge_case_rows_can_be_reconstructed_from_packed_sequences(spark):
    encoder = Encoder.from_file(spark, WORD_LEVEL, end_id=1)
    packed_df = pack_documents(
        create_edge_case_documents(spark), encoder, pool_bytes=300_000
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=9).collect()
    }
    ids_by_doc = defaultdict(list)
    segments = packed_df.orderBy("doc_id", "start").collect()
    for segment in segments:
        assert segment.start == len(ids_by_doc[segment.doc_id])
        sequence = np.frombuffer(sequences[segment.sequence_id].ids, "<u4")
        ids_by_doc[segment.doc_id] += sequence[
            segment.offset : segment.offset + segment.length
        ].tolist()
    assert ids_by_doc == {
        doc_id: [*reference_token_ids(WORD_LEVEL, text), 1]
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert all(
        segment.doc_tokens == len(ids_by_doc[segment.doc_id]) for segment in segments
    )
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [9] * (
            row.context_size - sum(row.lengths)
        )


def test_packing_does_not_depend_on_partitioning(spark):
    docs_df = create_documents_df(
        spark, [generate_text(n % 50, 7 * (n % 50)) for n in range(150)]
    )
    encoder = Encoder.from_file(spark, WORD_LEVEL, end_id=1)
    first, second = (
        collect_sorted_rows(
            pack_documents(docs_df.repartition(n), encoder, pool_bytes=60_000)
        )
        for n in (1, 5)
    )
    assert first == second


def test_edge_case_rows_round_trip_through_token_store_in_id_order(spark, tmp_path):
    path = str(tmp_path / "out")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tokens(
            create_edge_case_documents(spark),
            Encoder.from_file(spark, BYTE_LEVEL, end_id=2),
            path,
        )
    ids_by_doc = {
        doc_id: [*reference_token_ids(BYTE_LEVEL, text), 2]
        for doc_id, text in sorted(EDGE_CASE_TEXTS.items())
    }
    assert_rows_equal(
        read_tokens(spark, path),
        [
            (doc_id, len(token_ids), token_ids)
            for doc_id, token_ids in ids_by_doc.items()
        ],
    )
    assert_rows_equal(
        token_offsets(spark, path),
        zip(ids_by_doc, accumulate(map(len, ids_by_doc.values()), initial=0)),
    )
    files = sorted(Path(path).glob("part-*.orc"))
    assert len(files) > 1
    assert [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ] == list(ids_by_doc)


def test_stripes_are_read_in_parallel_and_pushdown_skips_row_groups(spark, tmp_path):
    path = str(tmp_path / "out")
    docs_df = spark.range(20_000).selectExpr(
        "id * 2 AS doc_id", "md5(string(id)) AS text"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_tokens(
            docs_df,
            Encoder.from_file(spark, BYTE_LEVEL, end_id=2),
            path,
            stripe_bytes=2**17,
        )
    (file,) = Path(path).glob("part-*.orc")
    assert orc.ORCFile(file).nstripes > 2
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert (
            read_tokens(spark, path)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 2
        )

    def count_matched_and_scanned_rows(doc_id):
        lookup_df = read_tokens(spark, path, [doc_id])
        matched_rows = lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return len(matched_rows), scan.metrics().apply("numOutputRows").value()

    assert count_matched_and_scanned_rows(20_500) == (1, 1000)
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(20_501) == (0, 0)


def test_empty_input(spark, tmp_path):
    path = str(tmp_path / "out")
    empty_df = create_documents_df(spark, [])
    encoder = Encoder.from_file(spark, BYTE_LEVEL, end_id=2)
    write_tokens(empty_df, encoder, path)
    assert (
        read_tokens(spark, path).collect() == token_offsets(spark, path).collect() == []
    )
    assert assemble_sequences(pack_documents(empty_df, encoder)).collect() == []
