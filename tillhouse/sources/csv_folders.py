"""Read directories of external CSV files with per-file headers and multiline records.

Spark's CSV reader maps columns by position and cannot split multiline files. This module reads files in blocks of
lines and propagates parser state to later blocks through one summary row per block.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.combine import broadcast_if_small, estimate_size_in_bytes
from tillhouse.sources.csv_files import (
    FIELD_PATTERN,
    QUOTED_TEXT_PATTERN,
    parse_field,
    split_fields,
)
from tillhouse.storage.workspace import advance, materialize, release

_COMPLETE_RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\r?\z"
_UNTERMINATED_RECORD_PATTERN = rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'
_NUMBER_FORMATS = {"bigint": r"-?\d+(?:\.0)?", "decimal(12,2)": r"-?\d+(?:\.\d+)?"}

_RECORD_COLUMNS = ["file_name", "line_no", "line_text"]
_BLOCK_KEY = ["file_name", "split", "block"]
_BLOCK_LINES = 4096
_TASK_BYTES = 64 * 2**20


@dataclass(frozen=True)
class CsvFolder:
    """A parsed set of CSV files: header rows (`first_lines`), `records` and the expected schema (`columns`).

    Headers are matched case-insensitively and in any order. Extra columns are ignored and empty fields become null.
    """

    first_lines: DataFrame
    records: DataFrame
    columns: Mapping[str, str]

    @classmethod
    def read(
        cls, spark: SparkSession, pattern: str, columns: Mapping[str, str]
    ) -> "CsvFolder":
        """Parse the UTF-8 files matching a glob pattern once and materialize them in the checkpoint directory."""
        text_df = _read_lines(spark, pattern)
        observation = Observation()
        unnumbered_df = materialize(
            text_df.observe(
                observation, estimate_size_in_bytes(text_df).alias("bytes")
            ),
            "csv-text",
        )
        lines_df = advance(
            unnumbered_df,
            _number_lines(unnumbered_df, observation.get["bytes"]),
            "csv-lines",
        )

        # Only headers and multiline records need multiple passes, so extract their lines in a single scan.
        is_single_line_record = F.expr(
            "line_no > 1 AND NOT starts_quoted AND NOT ends_quoted"
        )
        fragments_df = materialize(lines_df.where(~is_single_line_record), "csv-parts")
        merged_df = materialize(_merge_multiline_records(fragments_df), "csv-joined")
        release(fragments_df)

        header_lines_df = materialize(merged_df.where("line_no = 1"), "csv-headers")
        records_df = _strip_carriage_return(
            lines_df.where(is_single_line_record).select(*_RECORD_COLUMNS)
        ).union(merged_df)
        parsed_df = advance(
            lines_df,
            _parse_records(_judged(records_df, header_lines_df, columns), columns),
            "csv-records",
        )
        release(merged_df)
        return cls(header_lines_df, parsed_df, columns)

    def refused_files(self) -> DataFrame:
        """Return `file_name` and `missing_columns` for each file whose header lacks a required column."""
        headers_df = _parse_headers(self.first_lines, self.columns)
        return headers_df.where(F.size("missing_columns") > 0).select(
            "file_name", "missing_columns"
        )

    def accepted(self) -> DataFrame:
        """Return the valid records as typed columns."""
        return (
            self.records.where(F.isnull("reject_reason"))
            .drop(*_RECORD_COLUMNS, "reject_reason")
            .toDF(*self.columns)
        )

    def rejected(self) -> DataFrame:
        """Return the raw invalid records with their file, starting line and reason: `header`, `shape` or `type`."""
        return self.records.where(F.isnotnull("reject_reason")).select(
            *_RECORD_COLUMNS, "reject_reason"
        )


def _parse_headers(header_lines_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return each file's column count (`width`), the `positions` of the expected columns and any `missing_columns`."""
    header = F.transform(
        split_fields(F.col("line_text")), lambda name: F.lower(F.trim(name))
    )
    missing = F.array_except(F.lit(list(columns)), header).alias("missing_columns")
    positions = F.array(
        *[F.array_position(header, name).cast("int") - 1 for name in columns]
    )
    return header_lines_df.select(
        "file_name",
        F.size(header).alias("width"),
        positions.alias("positions"),
        missing,
    )


def _judged(
    records_df: DataFrame, header_lines_df: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    text = F.col("line_text")
    reason = F.when(F.size("missing_columns") > 0, "header")
    reason = reason.when(
        ~text.rlike(_COMPLETE_RECORD_PATTERN) | (F.size("fields") != F.col("width")),
        "shape",
    )
    for index, data_type in enumerate(columns.values()):
        if data_type != "string":
            matches_format = _get_field(index).rlike(
                rf"\A{_NUMBER_FORMATS[data_type]}\z"
            )
            is_valid_number = (
                matches_format & _get_typed_field(index, data_type).isNotNull()
            )
            reason = reason.when((_get_field(index) != "") & ~is_valid_number, "type")
    fields_df = records_df.where((F.col("line_no") > 1) & (text != "")).withColumn(
        "fields", split_fields(text)
    )
    headers_df = _parse_headers(broadcast_if_small(header_lines_df), columns)
    return fields_df.join(headers_df, "file_name").withColumn("reject_reason", reason)


def _parse_records(validated_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return typed values for valid records, and the source location, raw text and reason for rejected ones."""
    is_accepted = F.isnull("reject_reason")
    raw_columns = [
        F.when(~is_accepted, F.col(name)).alias(name) for name in _RECORD_COLUMNS
    ]
    typed_columns = [
        F.when(is_accepted, _get_typed_field(index, data_type)).alias(f"value_{index}")
        for index, data_type in enumerate(columns.values())
    ]
    return validated_df.select(*raw_columns, "reject_reason", *typed_columns)


def _get_field(index: int) -> Column:
    return F.get("fields", F.col("positions")[index])


def _get_typed_field(index: int, data_type: str) -> Column:
    return parse_field(_get_field(index), data_type)


def _read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read lines with their block ID and quote state transitions.

    The flags say whether a line ends inside a quoted field if it starts outside one (`opens`) or in one (`stays_open`).
    """
    text = F.col("line_text")
    lines_df = spark.read.text(pattern, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    opens = text.rlike(_UNTERMINATED_RECORD_PATTERN)
    stays_open = F.concat(F.lit('"'), text).rlike(_UNTERMINATED_RECORD_PATTERN)
    block_id = F.expr(f"read_order DIV {_BLOCK_LINES}")
    return lines_df.withColumns(
        {"block": block_id, "opens": opens, "stays_open": stays_open}
    )


def _number_lines(lines: DataFrame, total_bytes: int) -> DataFrame:
    """Assign line numbers and compute the `starts_quoted` and `ends_quoted` flags.

    Each line either resets the quote state to a known value, preserves it or toggles it. The current state is
    therefore the value at the last reset, inverted once for each toggle since then.
    """
    # Spark would size partitions by compressed bytes, which greatly underestimates the memory needed for the sort.
    num_partitions = math.ceil(total_bytes / _TASK_BYTES)
    lines = lines.repartition(
        max(num_partitions, lines.sparkSession.sparkContext.defaultParallelism),
        *_BLOCK_KEY,
    )

    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("read_order")
    toggle = F.expr("int(opens AND NOT stays_open)")
    lines = lines.withColumns(
        {
            "lines": F.row_number().over(block_window),
            "flips": F.sum(toggle).over(block_window),
        }
    )
    reset_state = F.when(
        F.col("opens") == F.col("stays_open"),
        F.col("opens").cast("int") - F.col("flips"),
    )

    blocks_df = lines.groupBy(*_BLOCK_KEY).agg(
        F.max("lines").alias("lines"),
        F.max("flips").alias("flips"),
        F.max_by(reset_state, F.when(reset_state.isNotNull(), F.col("lines"))).alias(
            "settled"
        ),
    )
    preceding_window = _preceding_rows_window("split", "block")
    blocks_df = blocks_df.withColumns(
        {
            name: F.zeroifnull(F.sum(name).over(preceding_window))
            for name in ("lines", "flips")
        }
    )
    initial_state = F.zeroifnull(
        F.last(F.col("settled") - F.col("flips"), True).over(preceding_window)
    ) + F.col("flips")
    blocks_df = blocks_df.select(
        *_BLOCK_KEY,
        F.col("lines").alias("lines_before"),
        initial_state.alias("opening"),
    )

    last_reset_state = F.last(reset_state, True).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_quoted = (
        F.pmod(
            F.coalesce("last_settled", "opening") + F.col("flips") - toggle, F.lit(2)
        )
        == 1
    )
    return (
        lines.withColumn("last_settled", last_reset_state)
        .join(broadcast_if_small(materialize(blocks_df, "csv-blocks")), _BLOCK_KEY)
        .select(
            "file_name",
            (F.col("lines_before") + F.col("lines")).alias("line_no"),
            "line_text",
            starts_quoted.alias("starts_quoted"),
            F.when(starts_quoted, F.col("stays_open"))
            .otherwise(F.col("opens"))
            .alias("ends_quoted"),
        )
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per record and strip the line ending. Improperly closed records are left unmerged."""
    text = F.col("line_text")
    starts_quoted = F.col("starts_quoted")
    ends_quoted = F.col("ends_quoted")
    fragments_df = lines.withColumn("block", F.expr(f"line_no DIV {_BLOCK_LINES}"))
    last_record_start = F.max(F.when(~starts_quoted, F.col("line_no")))
    blocks_df = fragments_df.groupBy("file_name", "block").agg(
        last_record_start.alias("start")
    )
    blocks_df = blocks_df.select(
        "file_name",
        "block",
        F.max("start").over(_preceding_rows_window("block")).alias("start_before"),
    )
    block_window = Window.partitionBy("file_name", "block").orderBy("line_no")
    first_line = F.coalesce(last_record_start.over(block_window), "start_before")
    closes_record = ~ends_quoted & F.concat(F.lit('"'), text).rlike(
        _COMPLETE_RECORD_PATTERN
    )
    is_closed = F.bool_or(closes_record).over(
        Window.partitionBy("file_name", "first_line")
    )
    merged_df = (
        fragments_df.join(blocks_df, ["file_name", "block"])
        .withColumn("first_line", first_line)
        .withColumn(
            "first_line",
            F.when(is_closed, F.col("first_line")).otherwise(F.col("line_no")),
        )
        .groupBy("file_name", "first_line")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("line_no", text)))["line_text"],
                "\n",
            )
        )
    )
    return _strip_carriage_return(merged_df.toDF(*_RECORD_COLUMNS))


def _strip_carriage_return(records_df: DataFrame) -> DataFrame:
    text = F.col("line_text")
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return records_df.withColumn("line_text", stripped_text)


def _preceding_rows_window(*order: str) -> WindowSpec:
    return (
        Window.partitionBy("file_name")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
