"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input schema. Every stage treats
null text as empty while keeping it null, drops rows with a null id, deduplicates by id (keeping the maximum text
value), passes extra columns through regardless of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import jobs
from tillhouse.llm.corpus import (
    deduplicate_by_key,
    read_table,
    materialize_and_clean_shuffles,
)
from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import classify
from tillhouse.llm.repeats import remove_repeats_in_place
from tillhouse.session import job
from tillhouse.storage.workspace import release


@job
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels in `sf_dir`. Keep all if there are no labels."""
    scores = classify(docs, jobs.quality_classifier(spark, sf_dir))
    return _exclude_ids(docs, scores.where(F.col("score") < jobs.MIN_QUALITY))


@job
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return _exclude_ids(
        docs,
        find_near_duplicates(docs, shingle_words=5, threshold=0.8).where("NOT kept"),
    )


@job
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 35-word span that occurs more than once, and drop documents that lose all their words."""
    deduplicated_df = remove_repeats_in_place(docs, jobs.MIN_REPEAT_WORDS)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


@job
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return _exclude_ids(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


@job
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a packed sequence."""
    return pack_documents(docs, jobs.load_packing_encoder(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


@job
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_df = docs
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir), name)
        release(previous_df)
    return docs


def _exclude_ids(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join on the rejected ids, materialized first so Spark knows their size and shuffles the texts only if the id set is large."""
    filtered_df = deduplicate_by_key(docs).join(
        materialize_and_clean_shuffles(rejected_df.select("doc_id"), "rejected"),
        "doc_id",
        "left_anti",
    )
    return filtered_df.select(*[f"`{name}`" for name in docs.columns])
