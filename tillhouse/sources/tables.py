"""Read tables from a data directory.

This is either an input directory, with each table stored as a Parquet file or directory named `<table>.parquet`, or
the output directory of a load job, in which case the seven raw tables are read from its raw layer.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.storage.catalog import RAW
from tillhouse.storage.files import Folder


def get_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a table's path, preferring `<table>.parquet` over the raw layer."""
    folder = Folder(spark, data_dir)
    input_path = f"{table}.parquet"
    raw_path = f"{RAW}/{schemas.get_short_name(table)}"
    return f"{data_dir}/{input_path if folder.has(input_path) or not folder.has(raw_path) else raw_path}"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table using its declared schema."""
    path = get_table_path(spark, data_dir, table)
    return read_files(spark, path, table, [path])


def read_files(
    spark: SparkSession, path: str, table: str, files: Sequence[str]
) -> DataFrame:
    """Read specific files from the table at `path` using its declared schema."""
    # Set `basePath` to the table directory to preserve partition columns.
    is_subpath = files[0] != path and files[0].startswith(
        f"{Folder(spark, path).absolute()}/"
    )
    reader = spark.read.option("basePath", path) if is_subpath else spark.read
    if path.endswith(".parquet"):
        return reader.schema(schemas.get_ddl(table)).parquet(*files)
    raw_df = reader.schema(
        schemas.get_ddl(table).replace("timestamp_ntz", "string").upper()
    ).parquet(*files)
    return raw_df.selectExpr(
        *[
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schemas.columns(table).items()
        ]
    )


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple tables into a dict keyed by table name."""
    return {table: read_table(spark, data_dir, table) for table in tables}


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream. A backlog is split into micro-batches to limit reprocessing on restart."""
    reader = spark.readStream.schema(schemas.get_ddl(table)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source only accepts a single file through a glob pattern, which also works for a directory.
    return reader.parquet(f"{data_dir}/{{{table}}}.parquet")
