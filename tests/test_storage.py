import os
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, stop_at_commit
from tillhouse.session import create_local_df
from tillhouse.storage.catalog import Catalog
from tillhouse.storage.versioned import VersionedTable
from tillhouse.storage.workspace import (
    advance,
    materialize,
    release,
    get_checkpoint_dir,
)

SCHEMA = "id bigint, on_day date"
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (10, 11, 12))
INITIAL_ROWS = [(1, MONDAY), (2, TUESDAY), (None, None)]


@pytest.fixture
def open_table(spark, tmp_path):
    def _open_table(period="day"):
        return VersionedTable(spark, str(tmp_path), SCHEMA, F.col("on_day"), period)

    _open_table().commit(create_local_df(spark, INITIAL_ROWS, SCHEMA), position=0)
    return _open_table


def test_merge_moves_rows_and_rewrites_only_affected_partitions(spark, open_table):
    table = open_table()
    files_before = set(table.read().inputFiles())
    updates_df = create_local_df(spark, [(1, WEDNESDAY)], SCHEMA)
    table.replace(updates_df.select("id"), updates_df)
    assert_rows_equal(open_table().read(), [(1, WEDNESDAY), *INITIAL_ROWS[1:]])
    assert len(files_before & set(table.read().inputFiles())) == 2
    assert [Path(directory).name for directory in table.superseded()] == [
        "day=20250310"
    ]


def test_merge_matches_null_keys(spark, open_table):
    open_table().replace(
        create_local_df(spark, [(None,)], "id bigint"),
        create_local_df(spark, [], SCHEMA),
    )
    assert_rows_equal(open_table().read(), INITIAL_ROWS[:2])


def test_batch_commit_is_atomic_and_idempotent(spark, open_table):
    batch_df = create_local_df(spark, [(3, MONDAY)], SCHEMA)
    with stop_at_commit(1):
        open_table().commit(batch_df, position=1)
    assert_rows_equal(open_table().read(), INITIAL_ROWS)
    for _ in range(2):
        open_table().commit(batch_df, position=1)
    assert_rows_equal(open_table().read(), [*INITIAL_ROWS, (3, MONDAY)])


def test_partition_is_compacted_after_repeated_appends(spark, open_table, monkeypatch):
    monkeypatch.setattr("tillhouse.storage.versioned.MAX_FOLDERS_PER_PARTITION", 2)
    table = open_table()
    for row in [(3, MONDAY), (4, MONDAY)]:
        table.commit(create_local_df(spark, [row], SCHEMA))
    assert_rows_equal(table.read(), [*INITIAL_ROWS, (3, MONDAY), (4, MONDAY)])
    assert len(table.read(["20250310"]).inputFiles()) == 1


def test_stale_writer_is_rejected(spark, open_table):
    writer, stale_writer = open_table(), open_table()
    writer.overwrite(create_local_df(spark, [(7, MONDAY)], SCHEMA))
    with pytest.raises(FileExistsError):
        stale_writer.overwrite(create_local_df(spark, [(8, MONDAY)], SCHEMA))
    assert_rows_equal(open_table().read(), [(7, MONDAY)])


def test_table_retains_original_partition_granularity(open_table):
    table = open_table("month")
    assert table.partitions_of(table.read()) == {"20250310", "20250311", "undated"}


def test_publish_drops_stale_partitions(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    for rows in (INITIAL_ROWS, [(5, MONDAY)]):
        catalog.publish_table(
            create_local_df(spark, rows, SCHEMA),
            "things",
            " reports ",
            partition_by=["on_day"],
        )
    assert_rows_equal(spark.table("reports.things"), [(5, MONDAY)])
    assert [path.name for path in (tmp_path / "reports/things").glob("on_day=*")] == [
        "on_day=2025-03-10"
    ]


def test_publish_without_layer_uses_default_schema(spark, tmp_path):
    Catalog(spark, str(tmp_path)).publish_table(
        create_local_df(spark, INITIAL_ROWS, SCHEMA), "loose_things", None
    )
    assert_rows_equal(spark.table("default.loose_things"), INITIAL_ROWS)


def test_relative_root_resolves_against_working_directory(spark, tmp_path):
    Catalog(spark, os.path.relpath(tmp_path)).publish_table(
        create_local_df(spark, INITIAL_ROWS, SCHEMA), "things", "nearby"
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "nearby/things")), INITIAL_ROWS)


def test_attach_resolves_table_under_own_catalog_root(spark, tmp_path):
    catalog, other_catalog = (
        Catalog(spark, str(tmp_path / name)) for name in ("it's the first", "second")
    )
    catalog.publish_table(
        create_local_df(spark, INITIAL_ROWS, SCHEMA), "things", "attached"
    )
    other_catalog.publish_table(
        create_local_df(spark, [("other",)], "name string"), "things", "attached"
    )
    assert_rows_equal(catalog.attach("things", "attached"), INITIAL_ROWS)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cleanup_deletes_superseded_state_but_preserves_caller_tables(
    spark, open_table
):
    previous_df = materialize(spark.range(3))
    external_df = open_table().read()
    previous_files = [
        Path(path.removeprefix("file:")) for path in previous_df.inputFiles()
    ]
    next_df = advance(previous_df, previous_df.selectExpr("id + 1 AS id"))
    release(external_df)
    assert_rows_equal(next_df, [(1,), (2,), (3,)])
    assert not any(path.exists() for path in previous_files)
    assert_rows_equal(external_df, INITIAL_ROWS)


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
