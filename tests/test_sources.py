"""Test source parsing with synthetic CSV exports and API responses, many of them deliberately malformed."""

import csv
import json
import time
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
)
from tillhouse import schemas
from tillhouse.session import create_local_df
from tillhouse.sources import csv_files, csv_folders, rate_feed
from tillhouse.sources.csv_folders import CsvFolder
from tillhouse.sources.tables import read_tables

DAY = date(2025, 3, 9)


def create_csv_lines_df(spark, table, lines):
    rows = [
        (line_id, f"{table}/a.csv", line_id + 1, text)
        for line_id, text in enumerate(["header", *lines])
    ]
    return create_local_df(spark, rows, schemas.get_ddl("csv_lines"))


def payloads(spark, *bodies):
    return create_local_df(
        spark,
        [(payload_id, DAY, 1, body) for payload_id, body in enumerate(bodies)],
        schemas.get_ddl("fx_payloads"),
    )


@pytest.fixture
def shop(spark, awkward_dir):
    return {
        name: df.drop(schemas.LOADED_AT)
        for name, df in read_tables(spark, awkward_dir, schemas.SHOP_TABLES).items()
    }


def test_event_parser_unquotes_and_casts_fields_and_rejects_invalid_lines(spark):
    valid = ['12.0,"",007, x ,"a,""b""\\",""""', ",,,,,"]
    malformed = [
        "1,2,3,4,5",
        "1,2,3,4,5,6,7",
        '1,a"b,3,4,5,6',
        '1,"a"b,3,4,5,6',
        '1,2,3,4,5,"open',
        " ",
    ]
    bad_type = [
        f"{event_id},s,1,t,u,v"
        for event_id in ("12.5", "-1", " 1", "1" * 19, "٣", "event_id")
    ]
    parsed = collect_sorted_rows(
        csv_files.WEB_EVENTS.parse(
            create_csv_lines_df(
                spark, "web_events", [*valid, "", *malformed, *bad_type]
            )
        )
    )
    assert parsed[:2] == [
        (1, 12, None, 7, " x ", 'a,"b"\\', '"', None),
        (2, *[None] * 7),
    ]
    assert [row[1:] for row in parsed[2:]] == [
        (*[None] * 6, reason) for reason in ["shape"] * 6 + ["type"] * 6
    ]


def test_spend_is_rounded_to_cents_from_raw_string(spark):
    amounts = [
        "1.005",
        "-1.005",
        "1.004" + "9" * 60,
        "999999999.995",
        '"1,204.50"',
        "1e3",
        "1.",
        "1234567890",
    ]
    lines_df = create_csv_lines_df(
        spark, "marketing_spend", [f"d,c,k,{amount},1,1" for amount in amounts]
    )
    parsed = collect_sorted_rows(
        csv_files.MARKETING_SPEND.parse(lines_df), "line_id", "spend_usd"
    )
    assert [amount for _, amount in parsed] == [
        *map(Decimal, ["1.01", "-1.01", "1.00", "1000000000"]),
        *[None] * 4,
    ]


def test_long_quoted_field_is_not_truncated(spark):
    lines_df = create_csv_lines_df(
        spark, "web_events", ['1,s,2,t,"' + 'a,""' * 200_000 + '",at']
    )
    assert csv_files.WEB_EVENTS.accepted(lines_df).first().page_url == 'a,"' * 200_000


def test_multiline_records_and_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path
):
    rng = Random(0)
    rows = [
        (
            n,
            *(
                "".join(rng.choices('a,"\r\n\n é', k=rng.randrange(9)))
                for _ in range(2)
            ),
        )
        for n in range(300)
    ]
    rows.append((300, "line\n" * 400, "end"))
    with (tmp_path / "a.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([("ID", "First", "last"), *rows])
        file.write("short\r\n")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        source = CsvFolder.read(
            spark,
            f"{tmp_path}/*.csv",
            {"id": "bigint", "first": "string", "last": "string"},
        )
    assert_rows_equal(
        source.accepted(), [(n, first or None, last or None) for n, first, last in rows]
    )
    last_line_no = (tmp_path / "a.csv").read_bytes().count(b"\n")
    assert collect_sorted_rows(source.rejected(), "line_no", "line_text") == [
        (last_line_no, "short")
    ]


def test_large_file_uses_distributed_sort_and_broadcasts_header(
    spark, tmp_path, monkeypatch
):
    rows = [(row_id, "a\n" * (9_000 if row_id == 5 else 2)) for row_id in range(20_000)]
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("id", "text"), *rows])
    original_advance = csv_folders.advance
    lines_per_task = []

    def count_and_advance(df, *args):
        if "line_no" in df.columns:
            lines_per_task.extend(
                count
                for _, count in df.groupBy("_metadata.file_path").count().collect()
            )
        return original_advance(df, *args)

    monkeypatch.setattr(csv_folders, "advance", count_and_advance)
    monkeypatch.setattr(csv_folders, "_TASK_BYTES", 2**20, raising=False)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        source = CsvFolder.read(
            spark, f"{tmp_path}/*.csv", {"id": "bigint", "text": "string"}
        )
        assert max(lines_per_task) < sum(lines_per_task) * 0.6
        assert "hashpartitioning" not in get_executed_plan(source.accepted())
    assert_rows_equal(source.accepted(), rows)


def test_columns_are_matched_by_header_and_invalid_records_and_files_are_isolated(
    spark, tmp_path
):
    (tmp_path / "swapped.csv").write_text(
        'b,extra,a\n2,x,1\n4,x"y,3\n6,,-5\n8,"never closed,7\n10,,9\nx,,11\n'
    )
    (tmp_path / "lacking.csv").write_text("a,note\n1,x\n")
    source = CsvFolder.read(spark, f"{tmp_path}/*.csv", {"a": "bigint", "b": "bigint"})
    assert_rows_equal(source.accepted(), [(1, 2), (-5, 6), (9, 10)])
    reasons = {2: "header", 3: "shape", 5: "shape", 7: "type"}
    assert_rows_equal(
        source.rejected().select("line_no", "reject_reason"), reasons.items()
    )
    assert_rows_equal(source.refused_files(), [(f"file:{tmp_path}/lacking.csv", ["b"])])


def test_handles_duplicate_null_and_blank_records_and_header_edge_cases(
    spark, tmp_path
):
    contents = {
        "empty": b"",
        "header_only": b"id,line_text",
        "blank_first": b"\nid,line_text\n",
        "long_header": b'"a\r\nb",LINE_TEXT,ID\r\n,x,1\r\n,x,1\r\n\r\n\n,,\r\n,"y\r\n\r\n",\r\n\r\r\n,z,1e3\r\n',
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content)
    columns = {"id": "bigint", "line_text": "string"}
    source = CsvFolder.read(spark, f"{tmp_path}/*.csv", columns)
    assert_rows_equal(
        source.accepted(), [(1, "x"), (1, "x"), (None, None), (None, "y\r\n\r\n")]
    )
    rejected = [
        (2, "id,line_text", "header"),
        (11, "\r", "shape"),
        (12, ",z,1e3", "type"),
    ]
    assert_rows_equal(source.rejected().drop("file_name"), rejected)
    assert_rows_equal(
        source.refused_files(), [(f"file:{tmp_path}/blank_first.csv", list(columns))]
    )

    empty_source = CsvFolder.read(spark, f"{tmp_path}/empty.csv", columns)
    assert empty_source.accepted().dtypes == list(columns.items())
    assert [
        collect_sorted_rows(df)
        for df in (
            empty_source.accepted(),
            empty_source.rejected(),
            empty_source.refused_files(),
        )
    ] == [[]] * 3


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text('a ,"\\\r\n\t\0#é😀 ', max_size=6),
        min_size=150,
        max_size=200,
    )
)
def test_csv_export_round_trips_with_spark_and_stdlib_readers(
    spark, tmp_path_factory, texts
):
    export_dir = tmp_path_factory.mktemp("csv") / "export"
    schema = "first string, id bigint, last string"
    csv_files.write_csv(
        create_local_df(
            spark, [(text, n, text) for n, text in enumerate(texts)], schema
        ),
        str(export_dir),
    )
    assert_rows_equal(
        csv_files.read_csv(spark, str(export_dir), schema),
        [(text or None, n, text or None) for n, text in enumerate(texts)],
    )
    records = {}
    for path in export_dir.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records |= {
                int(record["id"]): record["last"]
                for record in csv.DictReader(file, strict=True)
            }
    assert records == {n: text or "" for n, text in enumerate(texts)}


def test_flattens_time_series_and_snapshot_payloads(spark):
    series = '{"base": "eur", "Base": "X", "rates": {"d1": {"A": 1, "a": null}, "d2": {}, "d3": {"A": 1e-2}}}'
    snapshot = '\n{"base": null, "date": "d4", "extra": [{}],\n "rates": {"A": null}}\n'
    assert_rows_equal(
        rate_feed.flatten(payloads(spark, series, snapshot)),
        [
            (0, "d1", "eur", "A", 1.0),
            (0, "d1", "eur", "a", None),
            (0, "d3", "eur", "A", 0.01),
            (1, "d4", "USD", "A", None),
        ],
    )


def test_duplicate_json_keys_use_last_value(spark):
    bodies = [
        '{"base": "X", "base": "Y", "rates": {"gone": {"A": 1}}, "rates": {"d": {"B": 1}, "d": {"A": 2, "A": 3}}}',
        '{"base": 1, "base": "Y", "rates": [1], "rates": {"d": 5, "d": {"A": "text", "A": 3}}}',
        '{"base": "Y", "date": "c", "date": "d", "rates": {"c": {"A": 1}}, "rates": {"A": {}, "A": 3}}',
    ]
    assert_rows_equal(
        rate_feed.flatten(payloads(spark, *bodies)),
        [(n, "d", "Y", "A", 3.0) for n in range(3)],
    )


def test_payloads_with_invalid_json_or_schema_are_unusable(spark):
    valid = '{"date": "d", "rates": {"A": 1}}'
    malformed = [
        None,
        "",
        "<html>",
        "null",
        valid[:-1],
        valid + "}",
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    invalid_schema = [
        valid.replace("1", rate) for rate in ('"1"', "true", "NaN", "[1]")
    ] + [
        '{"rates": {"A": 1}}',
        '{"date": 5, "rates": {"A": 1}}',
        '{"date": "d", "Rates": {"A": 1}}',
        '{"date": "d", "rates": {"A": 1}, "rates": null}',
        '{"rates": {"d": {"A": 1}, "e": 2}}',
        '{"rates": {"d": {"A": 1, "B": "2"}}}',
        '{"rates": {"d": {}}}',
    ]
    payloads_df = payloads(spark, valid, *malformed, *invalid_schema)
    assert collect_sorted_rows(rate_feed.flatten(payloads_df), "payload_id") == [(0,)]
    assert rate_feed.find_unusable_payloads(payloads_df).count() == len(
        malformed
    ) + len(invalid_schema)


def test_pull_without_usable_payload_falls_back_to_static_rates(spark):
    quotes_df = rate_feed.select_best_quotes(payloads(spark, None, "{}"))
    rates = {"EUR": 0.92, "GBP": 0.79, "JPY": 157.0, "CAD": 1.44}
    assert_rows_equal(
        quotes_df,
        [(DAY, None, None, "2025-01-01", "USD", *rate) for rate in rates.items()],
    )


def test_reads_payloads_from_json_files(spark, tmp_path):
    (tmp_path / "rates.json").write_text('{\n"rates": {"d": {"A": 2}}\n}')
    assert_rows_equal(
        rate_feed.get_latest_quotes(rate_feed.read_payloads(spark, str(tmp_path))),
        [("d", "USD", "A", 2.0)],
    )


def test_payload_files_are_ranked_by_filename_with_fallback_to_payload_format(
    spark, tmp_path
):
    series = '{"rates": {"d": {"A": %d}}}'
    snapshot = '{"date": "d", "rates": {"A": %d}}'
    files = {
        "r.2026-01-05.2": series % 1,
        "r.2026-01-05.1": snapshot % 2,
        "year.2026-01-06": series % 3,
    }
    for name, body in (
        files | {f"{letter}.2026-01-06": snapshot % 4 for letter in "abcdef"}
    ).items():
        (tmp_path / f"{name}.json").write_text(body)
    quotes_df = rate_feed.select_best_quotes(
        rate_feed.read_payloads(spark, str(tmp_path))
    )
    assert collect_sorted_rows(quotes_df, "pull_date", "rate_to_usd") == [
        (date(2026, 1, 5), 2),
        (date(2026, 1, 6), 3),
    ]


def test_flattens_large_time_series_within_time_limit(spark):
    body = json.dumps({"rates": {f"day {n}": {"A": n} for n in range(64_000)}})
    start_time = time.monotonic()
    assert rate_feed.flatten(payloads(spark, body)).count() == 64_000
    assert time.monotonic() - start_time < 60
