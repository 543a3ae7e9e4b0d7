"""Load all sources into the raw layer."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.session import run_in_parallel
from tillhouse.sources import csv_files, landing, rate_feed
from tillhouse.sources.csv_folders import CsvFolder
from tillhouse.sources.database import Database, extract_shop
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.storage.catalog import RAW, Catalog
from tillhouse.storage.files import Folder

_EXPORTS = (csv_files.WEB_EVENTS, csv_files.MARKETING_SPEND)


@dataclass(frozen=True)
class Sources:
    """Inputs for a load: a data directory and an optional source database for the shop tables.

    CSV exports and exchange rate payloads are read from the `csv_lines` and `fx_payloads` tables if present. Otherwise
    they are read from `<table>.csv`, `<table>.*.csv`, `<table>/*.csv` and `*.json` files.
    """

    spark: SparkSession
    data_dir: str
    database: Database | None = None

    def shop(self) -> Mapping[str, DataFrame]:
        """Read the four shop tables from the database if configured, otherwise from the data directory."""
        if self.database:
            return extract_shop(self.spark, self.database)
        return read_tables(self.spark, self.data_dir, schemas.SHOP_TABLES)

    def export(self, export: csv_files.Export) -> tuple[DataFrame, DataFrame]:
        """Return the accepted and rejected records for a CSV export."""
        if self._has("csv_lines"):
            lines = read_table(self.spark, self.data_dir, "csv_lines")
            return export.accepted(lines), export.rejected(lines)
        csv_folder = CsvFolder.read(
            self.spark, f"{self.data_dir}/{export.table}{{,.*,/*}}.csv", export.columns
        )
        return csv_folder.accepted(), csv_folder.rejected()

    def payloads(self) -> DataFrame:
        """Read the saved exchange rate API responses."""
        if self._has("fx_payloads"):
            return read_table(self.spark, self.data_dir, "fx_payloads")
        return rate_feed.read_payloads(self.spark, self.data_dir)

    def paths(self) -> list[str]:
        """List the paths in the data directory that a load may read."""
        tables = {*schemas.RAW_TABLES, *schemas.INBOX_TABLES}
        names = Folder(self.spark, self.data_dir).names()
        return [
            f"{self.data_dir}/{name}"
            for name in names
            if name.split(".")[0] in tables or name.endswith(".json")
        ]

    def _has(self, table: str) -> bool:
        return Folder(self.spark, self.data_dir).has(f"{table}.parquet")


def load(catalog: Catalog, sources: Sources, loaded_at: datetime) -> DataFrame:
    """Overwrite the seven raw tables and the quarantine of malformed CSV records, and return a raw table summary."""
    extracts = {
        schemas.get_short_name(table): df for table, df in sources.shop().items()
    }
    rejects = {}
    for export in _EXPORTS:
        extracts[export.table], rejects[export.table] = sources.export(export)
    extracts["fx_rates"] = rate_feed.get_latest_quotes(sources.payloads())
    write_tasks = [
        *(
            partial(landing.land, catalog, df, name, loaded_at)
            for name, df in extracts.items()
        ),
        *(
            partial(landing.quarantine, catalog, df, name)
            for name, df in rejects.items()
        ),
    ]
    run_in_parallel(catalog.spark, write_tasks)
    return landing.describe({name: catalog.table(name, RAW) for name in extracts})
