"""Scratch space shared by all executors, used for intermediate results and as the default output location."""

import re
import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tillhouse/{spark.sparkContext.applicationId}/{label}-{uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames created by `materialize` in this process. They must no longer be in use.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if df in _materialized_paths:
            spark = df.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(_materialized_paths.pop(df))
            path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(path, True)


def advance(state: DataFrame, next_state: DataFrame, label: str = "step") -> DataFrame:
    """Materialize the next iteration's state, then release the previous state."""
    materialized_df = materialize(next_state, label)
    release(state)
    return materialized_df
