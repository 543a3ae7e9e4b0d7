"""Integration tests for the jobs and the pipeline on the sample corpus."""

import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    lower,
    create_edge_case_documents,
    split,
)
from tests.support import assert_rows_equal
from tillhouse import cli, plain_sql
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_table, materialize_and_clean_shuffles
from tillhouse.session import create_local_df


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        sorted(
            zip(
                arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True
            )
        )
    )


def encode_documents(
    data_dir: str, tokenizer_file: str, eos_id: int
) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    )
    return {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id], "<u4"
        )
        for doc_id, text in read_column_by_id(data_dir, "documents", "text").items()
    }


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_groups, jobs.repeated_passages, jobs.archived_pages]
)
def test_job_matches_reference_sql(spark, medium_dir, job):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
    result = job(spark, medium_dir)
    expected = connection.sql(plain_sql.statements()[job.__name__])
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


def test_flags_only_documents_containing_benchmark_items(spark, medium_dir):
    def get_shingles(text):
        words = split(lower(text))
        return set(zip(*(words[offset:] for offset in range(6))))

    texts, items = (
        read_column_by_id(medium_dir, table, "text")
        for table in ("documents", "benchmark")
    )
    flags = jobs.benchmark_contamination(spark, medium_dir).collect()
    flagged_pairs = {(row.doc_id, item_id) for row in flags for item_id in row.item_ids}
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id in items
        if items[item_id] in text
    }
    assert exact_matches
    assert exact_matches <= flagged_pairs
    assert all(
        get_shingles(texts[doc_id]) & get_shingles(items[item_id])
        for doc_id, item_id in flagged_pairs
    )


def test_held_out_documents_are_scored_but_excluded_from_training(spark, small_dir):
    scores = by_id(jobs.language_model_scores(spark, small_dir))
    assert scores.keys() == read_column_by_id(small_dir, "documents", "text").keys()
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, row in scores.items()
    )
    train_rows = [row for row in scores.values() if not row.held_out]
    assert {row.train_tokens for row in scores.values()} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(row.n_known == row.n_tokens and row.score < 0 for row in train_rows)
    assert any(row.n_known < row.n_tokens for row in scores.values())


def test_predicts_quality_of_held_out_documents(spark, medium_dir):
    scores = by_id(jobs.quality_scores(spark, medium_dir))
    labels = read_column_by_id(medium_dir, "labels", "quality")
    for target_label in (0, 1):
        is_correct = [
            scores[doc_id].predicted == label
            for doc_id, label in labels.items()
            if scores[doc_id].held_out and label == target_label
        ]
        assert np.mean(is_correct) >= 0.8


def test_packed_chunk_checksums_match_tokenizer_output(spark, small_dir):
    token_ids = encode_documents(small_dir, "word_bpe_49k.json", 1)
    chunks = jobs.packed_pieces(spark, small_dir).collect()
    assert all(
        chunk.ids_crc32
        == zlib.crc32(token_ids[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert sequence_lengths.total() == sum(map(len, token_ids.values()))
    assert (
        sum(length not in (512, 1024, 2048) for length in sequence_lengths.values())
        <= 1
    )


def test_stored_token_checksums_match_tokenizer_output(spark, small_dir):
    token_ids = encode_documents(small_dir, "byte_bpe_50k.json", 2)
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (doc_id, offset, len(doc_tokens), zlib.crc32(doc_tokens))
        for (doc_id, doc_tokens), offset in zip(token_ids.items(), offsets)
    ]
    assert_rows_equal(jobs.stored_tokens(spark, small_dir), expected)


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"], cli.discover_jobs(jobs))
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs(jobs))


def test_cli_runs_job_and_saves_output(spark, small_dir, tmp_path):
    options = [
        "--data-dir",
        small_dir,
        "--path-column",
        "source",
        "--save",
        str(tmp_path / "out"),
    ]
    assert cli.main(["file_licenses", *options], cli.discover_jobs(jobs)) == 0
    saved_df = spark.read.parquet(str(tmp_path / "out"))
    assert (
        by_id(saved_df).keys()
        == read_column_by_id(small_dir, "documents", "text").keys()
    )


def test_each_stage_transforms_previous_stage_output(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize_and_clean_shuffles(stage(spark, results[-1], medium_dir), name)
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    raw, quality_filtered, near_deduped, substring_deduped, decontaminated = map(
        by_id, results[:-1]
    )
    items = read_column_by_id(medium_dir, "benchmark", "text").values()
    assert (
        raw.keys()
        > quality_filtered.keys()
        > near_deduped.keys()
        >= substring_deduped.keys()
        > decontaminated.keys()
    )
    assert len({row.text for row in near_deduped.values()}) == len(near_deduped)
    assert any(
        len(row.text) < len(near_deduped[doc_id].text)
        for doc_id, row in substring_deduped.items()
    )
    assert all(row.n_chars == len(row.text) for row in substring_deduped.values())
    assert not any(
        item in row.text for row in decontaminated.values() for item in items
    )
    assert {chunk.doc_id for chunk in results[-1].collect()} == decontaminated.keys()
    assert_rows_equal(corpus_pipeline.run(spark, medium_dir), results[-1].collect())


@pytest.mark.parametrize(
    ("stage", "dropped"),
    list(
        zip(
            [stage for _, stage in corpus_pipeline.STAGES],
            [set(), {4}, {3, 4}, {5}, set()],
            strict=True,
        )
    ),
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, stage, dropped):
    create_local_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    create_documents_df(spark, [EDGE_CASE_TEXTS[5]]).toDF(
        "item_id", "text"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = create_edge_case_documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = stage(spark, docs, str(tmp_path))
    if stage is corpus_pipeline.pack_sequences:
        assert_rows_equal(
            result.select("doc_id").distinct(),
            [(doc_id,) for doc_id in EDGE_CASE_TEXTS],
        )
    else:
        assert result.dtypes == docs.dtypes
        assert_rows_equal(
            result.select("doc_id", "text"),
            [row for row in EDGE_CASE_TEXTS.items() if row[0] not in dropped],
        )
    assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
