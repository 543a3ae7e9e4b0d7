"""Jobs that run the LLM operators with production settings on the full tables in a data directory."""

import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.llm import warc
from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.attention import AttentionNetwork
from tillhouse.llm.corpus import (
    arrow_schema,
    read_table,
    materialize_and_clean_shuffles,
    to_record_batch,
)
from tillhouse.llm.decontamination import flag_contaminated
from tillhouse.llm.language_models import PPMModel, UnigramModel, score_texts
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import classify, train_classifier
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.spot_signatures import SpotSigner, find_spot_duplicates
from tillhouse.llm.token_store import read_tokens, token_offsets, write_tokens
from tillhouse.llm.tokens import Encoder
from tillhouse.session import job
from tillhouse.storage.workspace import new_scratch_path

MIN_QUALITY = 0.3
MIN_REPEAT_WORDS = 35


@job
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles, and keep the first of each group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


@job
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document leaks."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


@job
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a byte-level PPM model and a unigram baseline, both trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(7) == 2
    model = PPMModel.train(docs.where(~is_held_out))
    baseline = UnigramModel.train(docs.where(~is_held_out))
    return score_texts(docs, model, baseline).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(baseline.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (F.col("bits") / F.col("n_symbols")).alias("bits_per_byte"),
    )


@job
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word spans and return a SHA-256 digest of each document's remaining words."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_WORDS
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, F.size("spans").alias("n_spans")
    )


@job
def fingerprint_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicate documents by their spot signatures, ignoring boilerplate such as menus and lists."""
    docs = read_table(spark, data_dir, "documents")
    return find_spot_duplicates(docs, SpotSigner.from_corpus(docs), threshold)


@job
def file_licenses(
    spark: SparkSession, data_dir: str, path_column: str = "path"
) -> DataFrame:
    """Resolve each file's license from its own notice, falling back to the nearest ancestor directory's license."""
    return scan_licenses(
        read_table(spark, data_dir, "documents").withColumn("path", F.col(path_column))
    )


@job
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. The labels in one of five folds are held out from training."""
    scores = classify(
        read_table(spark, data_dir, "documents"), quality_classifier(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted,
        *scores.columns[2:]
    )


@job
def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = defaults.LOAD_TIME,
) -> DataFrame:
    """Write all pages to deduplicated WARC files, then read them back and return the record metadata."""
    path = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), path, captured_at=loaded_at
    )
    records = warc.read_archives(spark, path).withColumn("sha1", F.sha1("payload"))
    # Recompute response digests so that a revisit resolves only if the payload survived the round trip intact.
    digest = F.when(
        F.col("record_type") == "response", warc.hex_to_base32("sha1")
    ).otherwise(F.col("payload_digest"))
    records = records.withColumns(
        {
            "payload_digest": digest,
            "payload_bytes": F.octet_length("payload").cast("long"),
        }
    )
    resolved = warc.resolve_revisits(
        materialize_and_clean_shuffles(records.drop("payload"), "records"),
        ["payload_bytes"],
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


@job
def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512, 1,024 and 2,048 tokens, and return a checksum for each chunk."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), load_packing_encoder(spark)
    )
    placement_cols = ["sequence_id", "offset", "context_size", "step_id", "rank"]
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *placement_cols
    )


@job
def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token IDs to ORC files, then read them back and return each document's offset and checksum."""
    path = output_dir or new_scratch_path(spark, "tokens")
    encoder = Encoder.from_file(spark, "byte_bpe_50k.json", end_id=2)
    write_tokens(read_table(spark, data_dir, "documents"), encoder, path)
    schema = "doc_id long, n_tokens long, ids_crc32 long"
    pa_schema = arrow_schema(schema)

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = RaggedArray.from_arrow(batch["ids"])
            yield to_record_batch(
                [
                    batch["doc_id"],
                    ids.sizes,
                    [zlib.crc32(row.astype("<u4")) for row in ids],
                ],
                pa_schema,
            )

    checksums = (
        read_tokens(spark, path)
        .select("doc_id", "ids")
        .mapInArrow(compute_checksums, schema)
    )
    return token_offsets(spark, path).join(checksums, "doc_id")


def quality_classifier(spark: SparkSession, data_dir: str) -> AttentionNetwork:
    """Train the quality classifier on the documents and labels in `data_dir`, excluding the held-out fold."""
    train_labels = read_table(spark, data_dir, "labels").where(_assign_fold(5) != 0)
    return train_classifier(read_table(spark, data_dir, "documents"), train_labels)


def load_packing_encoder(spark: SparkSession) -> Encoder:
    """Load the tokenizer, with its end token ID, that is used to build training sequences."""
    return Encoder.from_file(spark, "word_bpe_49k.json", end_id=1)


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
