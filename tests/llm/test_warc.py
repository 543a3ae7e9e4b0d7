import base64
import gzip
import hashlib
import re
import zlib
from datetime import datetime
from pathlib import Path
from random import Random

import pytest

from tests.llm.corpora import generate_text
from tests.support import assert_rows_equal
from tillhouse.llm.warc import read_archives, resolve_revisits, write_archives
from tillhouse.session import create_local_df, setting

CAPTURED_AT = datetime(2026, 3, 8, 2, 30)
PAGES_SCHEMA = "page_id long, url string, html string"


def read_gzip_members(path: Path) -> list[bytes]:
    remaining, members = path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    return members


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def test_output_conforms_to_warc_format(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, "http://b.example/", "<p>é</p>")]
    write_archives(
        create_local_df(spark, pages, PAGES_SCHEMA), str(tmp_path / "out"), CAPTURED_AT
    )
    records = {}
    for path in (tmp_path / "out").glob("part-*.warc.gz"):
        for index, record in enumerate(read_gzip_members(path)):
            header, _, content = record.partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (version, content[int(fields["Content-Length"]) :]) == (
                "WARC/1.1",
                b"\r\n\r\n",
            )
            assert (fields["WARC-Type"] == "warcinfo", fields["WARC-Date"]) == (
                index == 0,
                "2026-03-08T02:30:00Z",
            )
            assert re.fullmatch(
                r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>",
                fields["WARC-Record-ID"],
            )
            records[fields["WARC-Type"]] = fields, content[:-4]

    (response, body), (revisit, http_headers) = records["response"], records["revisit"]
    assert body == http_headers + "<p>é</p>".encode()
    assert response["WARC-Block-Digest"] == f"sha1:{digest(body)}"
    assert revisit["WARC-Block-Digest"] == f"sha1:{digest(http_headers)}"
    assert (
        response["WARC-Payload-Digest"]
        == revisit["WARC-Payload-Digest"]
        == "sha1:" + digest("<p>é</p>".encode())
    )
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert revisit["WARC-Refers-To-Target-URI"] == "http://b.example/"
    assert revisit["WARC-Record-ID"] != response["WARC-Record-ID"]
    assert "WARC-Refers-To" not in response


def test_edge_case_rows_round_trip(spark, tmp_path):
    # A synthetic page and URL that contain WARC delimiters and headers.
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    injection_url = "http://x/\r\nWARC-Type: revisit"
    html = {
        1: None,
        2: "",
        3: warc_like_html,
        4: warc_like_html,
        5: "z" * 2**24,
        6: "漢字",
    }
    html |= dict.fromkeys(range(10, 200), generate_text(1, 50))
    rows = [
        (n, {1: None, 3: injection_url}.get(n, "u"), text) for n, text in html.items()
    ]
    pages_df = create_local_df(
        spark, [*rows, rows[2], (6, "u", "lesser"), (None, "u", "lost")], PAGES_SCHEMA
    )
    write_archives(
        pages_df.selectExpr("*", "1 AS payload", "2 AS original"),
        str(tmp_path / "out"),
        CAPTURED_AT,
    )

    records_df = resolve_revisits(read_archives(spark, str(tmp_path / "out")))
    original_ids = {1: 2, 3: 4, **dict.fromkeys(range(10, 199), 199)}
    payloads = {n: (text or "").encode() for n, text in html.items()}
    expected = [
        (
            n,
            "revisit" if n in original_ids else "response",
            original_ids.get(n),
            payload,
            digest(payload),
        )
        for n, payload in payloads.items()
    ]
    assert_rows_equal(
        records_df.select(
            "page_id", "record_type", "refers_to", "payload", "payload_digest"
        ),
        expected,
    )
    expected_urls = [("urn:page:1",), ("http://x/%20%20WARC-Type:%20revisit",)]
    assert_rows_equal(
        records_df.where("page_id IN (1, 3)").select("url"), expected_urls
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_local_df(
        spark,
        [(1, "u", "é"), (2, "u", "é"), (3, "u", "e"), (4, "u", "e")],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, str(tmp_path / "out"), CAPTURED_AT, min_revisit_bytes=2)
    assert_rows_equal(
        read_archives(spark, str(tmp_path / "out"))
        .where("record_type = 'revisit'")
        .select("page_id"),
        [(1,)],
    )


def test_reads_uncompressed_files_and_rejects_truncated_records(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(record * 2)
    assert_rows_equal(
        read_archives(spark, str(tmp_path)).select("payload"), [(b"hello",)] * 2
    )
    # Intentionally truncate the record.
    (tmp_path / "short.warc.gz").write_bytes(gzip.compress(record[:-6]))
    with pytest.raises(Exception, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


def as_record(block: bytes) -> bytes:
    return (
        b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )


def test_streams_gzip_files_larger_than_binary_file_limit(spark, tmp_path):
    # Synthetic payloads that mix binary data with WARC delimiters and headers.
    rng = Random(1)
    fragments = [
        b"\r\n",
        b"\r\n\r\n",
        b"WARC/",
        b"\r\n\r\nWARC/",
        b"\xff\x00",
        as_record(b"inner"),
    ]
    blocks = [
        rng.randbytes(n % 3 * 200) + b"".join(rng.choices(fragments, k=n % 7))
        for n in range(3000)
    ]
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(as_record(block)) for block in blocks)
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(map(as_record, blocks)))
    )
    with (
        setting(spark, "spark.sql.sources.binaryFile.maxLength", "10000"),
        setting(spark, "spark.sql.files.maxPartitionBytes", "10000"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
    ):
        payloads = [
            row.payload for row in read_archives(spark, str(tmp_path)).collect()
        ]
    assert sorted(payloads) == sorted(blocks * 2)


def test_rejects_truncated_gzip_member(spark, tmp_path):
    member = gzip.compress(as_record(generate_text(1, 200).encode()))
    # Intentionally truncate the second member.
    (tmp_path / "short.warc.gz").write_bytes(member + member[:30])
    with pytest.raises(Exception, match="short.warc.gz"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    write_archives(
        create_local_df(spark, [], PAGES_SCHEMA), str(tmp_path / "out"), CAPTURED_AT
    )
    assert resolve_revisits(read_archives(spark, str(tmp_path / "out"))).collect() == []
