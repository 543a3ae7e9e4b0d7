"""Deduplicated WARC 1.1 web archives, which store each payload once and write duplicates as revisit records.

Only headers are shuffled by payload digest, and an aggregation selects the original for each digest, so a payload can
have any number of duplicates. Files are written by Spark's built-in writer, which makes task retries safe.
"""

import gzip
import io
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    CHUNK_BYTES,
    deduplicate_by_key,
    materialize_and_clean_shuffles,
    to_record_batch,
)
from tillhouse.operators.combine import join_skewed_to_aggregate
from tillhouse.storage.files import Folder
from tillhouse.storage.workspace import release

WARC_SUFFIX = ".warc.gz"
# The revisit profile that the WARC standard defines for identical payloads.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# The Base32 alphabets used by Spark's `conv` and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_GZIP_LEVEL = 3
_RECORD_SEPARATOR = b"\r\n\r\nWARC/"
_PARSED_SCHEMA = "headers map<string, string>, payload binary"


def write_archives(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one WARC record per page (`page_id`, `url`, `html`) to a new directory. `captured_at` must be in UTC.

    Among pages with identical payloads of at least `min_revisit_bytes`, the page with the highest id becomes the
    response and the rest become revisits. Each record is a separate gzip member, and each file starts with a warcinfo
    record. Null HTML becomes an empty payload, a missing URL becomes `urn:page:<id>`, and whitespace in URLs is
    escaped. Rows without an id are dropped, rows are deduplicated by id keeping the maximum `html`, and other columns
    are ignored.
    """
    pages = deduplicate_by_key(
        pages.select(F.col("page_id").cast("long"), "url", "html"), "page_id", "html"
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    uri = F.nullif(
        F.regexp_replace(F.col("url").cast("string"), r"[\x00-\x20\x7f]", "%20"),
        F.lit(""),
    )
    captures = pages.select(
        "page_id",
        F.coalesce(uri, F.concat(F.lit("urn:page:"), "page_id")).alias("uri"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )

    headers = materialize_and_clean_shuffles(
        captures.where(F.octet_length("payload") >= min_revisit_bytes).drop("payload"),
        "headers",
    )
    original_agg = F.max(F.struct("page_id", "uri")).alias("original")
    originals = headers.groupBy("sha1").agg(original_agg, F.count("*").alias("n"))
    revisits = join_skewed_to_aggregate(
        headers, originals.where("n > 1"), "sha1"
    ).where("page_id != original.page_id")
    resolved = captures.join(revisits.select("page_id", "original"), "page_id", "left")

    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    gzip_members = _build_records(resolved, date).mapInArrow(
        lambda batches: _compress_records(batches, date), "member binary"
    )
    gzip_members.select(F.col("member").cast("string")).write.options(
        maxRecordsPerFile=0
    ).text(path, "none", "\0")
    _add_warc_suffix(pages.sparkSession, path)
    release(headers)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from a directory of gzipped or plain WARC files. Corrupt files raise an error.

    Returns `record_id`, `record_type`, `page_id`, `url`, `payload_digest`, `refers_to_record` and `payload`, which is
    empty for revisits. A directory without archives yields no rows. A `.warc.gz` file is streamed and can be any size,
    whereas a plain `.warc` file must fit in a task's memory.
    """
    # Gzip files are not splittable, so one task reads their chunks in order. Plain files are read whole because Spark
    # could otherwise split them mid-payload.
    gzipped = spark.read.text(
        path, lineSep=_RECORD_SEPARATOR.decode(), pathGlobFilter=f"*{WARC_SUFFIX}"
    )
    uncompressed = spark.read.format("binaryFile").load(path, pathGlobFilter="*.warc")
    file_path = F.col("_metadata.file_path").alias("file")
    chunks = gzipped.select(
        file_path, F.col("value").cast("binary").alias("chunk")
    ).union(uncompressed.select(file_path, "content"))
    get_header = F.col("headers").getItem
    records = chunks.mapInArrow(_parse_batches, _PARSED_SCHEMA)
    return records.where(get_header("warc-type").isin("response", "revisit")).select(
        get_header("warc-record-id").alias("record_id"),
        get_header("warc-type").alias("record_type"),
        get_header("page-id").try_cast("long").alias("page_id"),
        get_header("warc-target-uri").alias("url"),
        F.substring_index(get_header("warc-payload-digest"), ":", -1).alias(
            "payload_digest"
        ),
        get_header("warc-refers-to").alias("refers_to_record"),
        "payload",
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from the response with the same payload digest, adding its page id as `refers_to`.

    If several responses match, the one with the highest id is used. If none match, these columns are null. `records`
    is scanned more than once, so select only the required columns and materialize it first.
    """
    original = F.struct(F.col("page_id").alias("refers_to"), *columns)
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    original_agg = F.max_by(original, F.struct("page_id", "record_id")).alias("of")
    originals = responses.groupBy("payload_digest").agg(original_agg)
    resolved = (
        join_skewed_to_aggregate(
            revisits.drop(*columns), originals, "payload_digest", "left"
        )
        .select("*", "of.*")
        .drop("of")
    )
    return responses.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        resolved
    )


def hex_to_base32(sha1_col: str) -> Column:
    """Convert a column of hex SHA-1 digests to Base32 for WARC headers. Ten hex digits map to eight Base32 digits."""
    groups = [
        F.lpad(F.conv(F.substring(sha1_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return F.translate(F.concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)


def _build_records(captures: DataFrame, date: str) -> DataFrame:
    """Serialize each capture to a binary WARC `record`, computing its ids, digests and content lengths."""

    def format_headers(start_line: str, fields: dict[str, Column]) -> Column:
        header_lines = [
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        ]
        return F.concat_ws(
            "\r\n", F.lit(start_line), *header_lines, F.lit("\r\n")
        ).cast("binary")

    def build_record_id(page_id_col: str) -> Column:
        name_hash = F.md5(F.concat(F.lit(f"{date} "), "sha1", F.lit(" "), page_id_col))
        return F.regexp_replace(
            name_hash,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )

    is_revisit = F.col("original").isNotNull()
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("payload"),
    }
    block = F.concat(
        format_headers("HTTP/1.1 200 OK", http_fields),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), hex_to_base32("sha1")),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), hex_to_base32("block_sha1")),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": build_record_id("original.page_id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block"),
    }
    blocks = captures.withColumn("block", block).withColumn(
        "block_sha1", F.sha1("block")
    )
    return blocks.select(
        F.concat(
            format_headers("WARC/1.1", warc_fields), "block", F.lit(b"\r\n\r\n")
        ).alias("record")
    )


def _compress_records(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    info_block = "software: tillhouse\r\nformat: WARC File Format 1.1\r\n"
    pending_warcinfo = [
        f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <{uuid4().urn}>\r\nWARC-Date: {date}\r\n"
        f"Content-Type: application/warc-fields\r\nContent-Length: {len(info_block)}\r\n\r\n{info_block}\r\n\r\n".encode()
    ]
    for batch in batches:
        records = chain(
            pending_warcinfo, (record.as_py() for record in batch["record"])
        )
        yield pa.record_batch(
            {
                "member": pa.array(
                    [_build_truncated_gzip_member(record) for record in records],
                    pa.binary(),
                )
            }
        )
        pending_warcinfo = []


def _build_truncated_gzip_member(record: bytes) -> bytes:
    """Build a gzip member without its trailing zero byte, which the text writer restores as the line separator.

    A member ends with the high byte of its uncompressed size. If that byte is nonzero (records of 16 MiB or more),
    an empty member is appended so that the output still ends in zero before truncation.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _add_warc_suffix(spark: SparkSession, path: str) -> None:
    """Rename the text writer's output files with the WARC suffix so that archive tools recognize them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    output_dir = hadoop_path(path)
    fs = output_dir.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    for name in Folder(spark, path).names():
        if not fs.rename(
            hadoop_path(output_dir, name),
            hadoop_path(output_dir, name.removesuffix(".txt") + WARC_SUFFIX),
        ):
            raise OSError(f"Could not give {path}/{name} the suffix {WARC_SUFFIX}")


class _ChunkedStream(io.RawIOBase):
    """Reassembles a file from its chunks so records can be parsed by length, as payloads may contain the separator."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (size := self._current.readinto(buffer))
            and (chunk := next(self._chunks, None)) is not None
        ):
            self._current = io.BytesIO(_RECORD_SEPARATOR + chunk)
        return size


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
    )
    headers, payloads, buffered_bytes = [], [], 0
    rows = chain.from_iterable(
        zip(batch["file"].to_pylist(), batch["chunk"], strict=True) for batch in batches
    )
    for _, file_rows in groupby(rows, itemgetter(0)):
        for fields, block in _split_records(
            io.BufferedReader(_ChunkedStream(chunk.as_py() for _, chunk in file_rows))
        ):
            is_http = fields.get("content-type", "").startswith("application/http")
            headers.append(list(fields.items()))
            payloads.append(block.partition(b"\r\n\r\n")[2] if is_http else block)
            buffered_bytes += len(block) + 512
            if buffered_bytes >= CHUNK_BYTES:
                yield to_record_batch([headers, payloads], schema)
                headers, payloads, buffered_bytes = [], [], 0
    yield to_record_batch([headers, payloads], schema)


def _split_records(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (with lowercased names) and content block of each record in a WARC file."""
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record but found {version[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.partition(b":")
            fields[name.lower().decode(errors="replace")] = value.strip().decode(
                errors="replace"
            )
        length = int(fields["content-length"])
        if len(block := stream.read(length)) < length:
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut off")
        yield fields, block
