"""Publish tables and views to warehouse layers."""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import Folder

RAW = "raw"
STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class Catalog:
    """A warehouse's namespace in the session catalog: one schema per layer, stored under `root/<layer>`.

    Use `prefix` to avoid schema name collisions between warehouses that share a catalog.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    def schema(self, layer: str | None) -> str:
        """Return the schema name: `prefix` plus the trimmed layer name, which defaults to the current database."""
        return self.prefix + (
            (layer or "").strip() or self.spark.catalog.currentDatabase()
        )

    def table(self, name: str, layer: str | None) -> DataFrame:
        """Read a table or permanent view by name."""
        return self.spark.table(f"{self.schema(layer)}.{name}")

    def view(self, name: str, layer: str | None) -> DataFrame:
        """Read a published temporary view by name."""
        return self.spark.table(self._view_name(name, layer))

    def publish_table(
        self,
        df: DataFrame,
        name: str,
        layer: str | None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Create or fully overwrite a Parquet table and return the saved table. Rerun if the write is interrupted."""
        schema = self._create_schema(layer)
        if partition_by:
            # Rebalance to avoid small files and to split large partitions across tasks.
            df = df.hint("rebalance", *partition_by)
        df.write.saveAsTable(
            f"{schema}.{name}",
            format="parquet",
            mode="overwrite",
            partitionBy=list(partition_by) or None,
            path=self._location(schema, name),
            partitionOverwriteMode="static",
        )
        return self.table(name, layer)

    def publish_view(self, df: DataFrame, name: str, layer: str | None) -> DataFrame:
        """Create or replace the temporary view `<schema>__<name>`. Temporary views cannot be schema-qualified."""
        df.createOrReplaceTempView(self._view_name(name, layer))
        return self.view(name, layer)

    def define_view(self, sql: str, name: str, layer: str | None) -> DataFrame:
        """Return a permanent view, creating it if missing or replacing it if its definition has changed."""
        view = f"{self._create_schema(layer)}.{name}"
        catalog = self.spark.catalog
        version = f"Definition {sha256(sql.encode()).hexdigest()[:16]}"
        if (
            not catalog.tableExists(view)
            or catalog.getTable(view).description != version
        ):
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} COMMENT '{version}' AS {sql}"
            )
        return self.table(name, layer)

    def attach(self, name: str, layer: str | None) -> DataFrame:
        """Register an unpartitioned table that a previous session wrote under this root."""
        schema = self._create_schema(layer)
        table = f"{schema}.{name}"
        catalog = self.spark.catalog
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType == "EXTERNAL"
        ):
            # Dropping an external table removes only its metadata, not its data files.
            self.spark.sql(f"DROP TABLE {table}")
        return catalog.createTable(table, self._location(schema, name), "parquet")

    def _create_schema(self, layer: str | None) -> str:
        schema = self.schema(layer)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {{path}}",
            path=self._location(schema),
        )
        return schema

    def _location(self, schema: str, *parts: str) -> str:
        # Use an absolute path, as the catalog resolves relative paths against Spark's warehouse directory.
        return "/".join(
            [
                Folder(self.spark, self.root).absolute(),
                schema.removeprefix(self.prefix),
                *parts,
            ]
        )

    def _view_name(self, name: str, layer: str | None) -> str:
        return f"{self.schema(layer)}__{name}"
