"""Test helpers for building input directories and comparing results."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse import plain_sql, schemas
from tillhouse.storage.files import Folder

ALL_TABLES = (*schemas.LOADED_TABLES, *schemas.INBOX_TABLES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def add_parquet_file(
    data_dir: Path | str, table: str, rows: Iterable[Sequence]
) -> None:
    """Add a Parquet file to an input table. Timestamps, dates and decimals may be passed as strings."""
    rows = list(rows)
    columns = {
        name: pa.array([row[index] for row in rows]).cast(_ARROW_TYPES[data_type])
        for index, (name, data_type) in enumerate(schemas.columns(table).items())
    }
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename atomically so a running stream never reads a partial file.
    pq.write_table(pa.table(columns), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `data_dir` and return its path. Unspecified tables are empty."""
    for table in ALL_TABLES:
        add_parquet_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def query(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query over the input tables and the library's named `plain_sql` statements."""
    return connect(data_dir).sql(plain_sql.inline_dependencies(sql))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect and sort a DataFrame's rows, optionally selecting a subset of columns."""
    return sort_rows(df.select(*columns or ["*"]).collect())


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring order. Floats use a relative tolerance; other values must match exactly."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == expected_row or actual_row == tuple(
            pytest.approx(v, rel=1e-7) if isinstance(v, float) else v
            for v in expected_row
        )


def assert_matches_sql(df: DataFrame, data_dir: str, statement_name: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the named `plain_sql` statement."""
    expected = query(data_dir, f"SELECT * FROM {statement_name}")
    assert df.columns == expected.columns
    assert_rows_equal(df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_files(df: DataFrame) -> int:
    """Execute the query and return the number of files scanned. The plan must not contain a shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(number: int) -> Iterator[None]:
    """Simulate a crash just before the job's `number`th commit, after that commit's data files are written."""
    create_text = Folder.create_text
    call_counter = count(1)

    def create_text_or_crash(folder: Folder, name: str, text: str) -> None:
        if next(call_counter) == number:
            raise SimulatedCrash("stopped on purpose")
        create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
