"""Scheduled refreshes of a persistent warehouse whose tables any session sharing the catalog can query by name."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.dates import utc_now
from tillhouse.models.views import build_view_definitions
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.combine import union_all
from tillhouse.operators.timeseries import Calendar
from tillhouse.plans import build
from tillhouse.quality.timeliness import check_freshness
from tillhouse.session import run_in_parallel
from tillhouse.sources import landing
from tillhouse.storage.catalog import INTERMEDIATE, RAW, STAGING, Catalog
from tillhouse.storage.files import Folder


def refresh(
    catalog: Catalog,
    sources: Mapping[str, DataFrame],
    calendar: Calendar,
    loaded_at: datetime,
) -> DataFrame:
    """Overwrite the raw tables and rebuild the marts from permanent views, redefining only views that changed.

    Returns an inspection report generated from a new session. The report is saved under `<root>/refreshes`.
    """
    write_raw = partial(landing.land, catalog, loaded_at=loaded_at)
    write_tasks = [
        partial(write_raw, df, schemas.get_short_name(table))
        for table, df in sources.items()
    ]
    run_in_parallel(catalog.spark, write_tasks)

    warehouse = Warehouse(catalog.spark, partial(_read_raw_table, catalog), calendar)
    view_definitions = build_view_definitions(
        *map(catalog.schema, (RAW, STAGING, INTERMEDIATE)), calendar
    )
    for model in warehouse.models:
        if not model.is_table:
            warehouse[model.name] = catalog.define_view(
                view_definitions[model.name], model.name, model.layer
            )
    with warehouse.sharing_lines():
        build.publish(
            catalog, warehouse, [model for model in warehouse.models if model.is_table]
        )
        # Sessions share the cache, so inspecting inside this block avoids recomputing the join of lines to orders.
        reader_catalog = replace(catalog, spark=catalog.spark.newSession())
        return _persist_report(catalog, inspect(reader_catalog, utc_now()))


def inspect(catalog: Catalog, as_of: datetime) -> DataFrame:
    """Query the catalog for each model's row count and USD total, and each raw table's row count and freshness."""
    warehouse = Warehouse(catalog.spark, partial(_read_raw_table, catalog))
    for model in warehouse.models:
        warehouse[model.name] = catalog.table(model.name, model.layer)
    model_stats = (
        build.describe(warehouse, warehouse.models)
        .withColumnRenamed("model", "name")
        .drop("materialized")
    )

    raw_tables = {table: warehouse[table] for table in schemas.RAW_TABLES}
    raw_stats = (
        landing.describe(raw_tables)
        .join(check_freshness(raw_tables, as_of), "table_name")
        .withColumn("layer", F.lit(RAW))
    )
    return union_all(
        [
            model_stats,
            raw_stats.selectExpr(
                "table_name AS name", "layer", "row_count", "status AS freshness"
            ),
        ]
    )


def _persist_report(catalog: Catalog, report: DataFrame) -> DataFrame:
    reports_dir = f"{catalog.root}/refreshes"
    path = f"{reports_dir}/{len(Folder(catalog.spark, reports_dir).names()) + 1:06d}"
    report.write.parquet(path)
    return catalog.spark.read.parquet(path)


def _read_raw_table(catalog: Catalog, table: str) -> DataFrame:
    return catalog.table(schemas.get_short_name(table), RAW)
