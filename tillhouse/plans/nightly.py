"""Nightly pipeline with load, build, test and freshness stages, resumable at stage boundaries."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.combine import union_all
from tillhouse.operators.timeseries import Calendar
from tillhouse.plans import build
from tillhouse.plans.load import Sources, load
from tillhouse.quality.checks import run_checks
from tillhouse.quality.suites import WAREHOUSE_CHECKS
from tillhouse.quality.timeliness import check_freshness
from tillhouse.storage.catalog import MARTS, RAW, Catalog
from tillhouse.storage.files import Folder, list_files

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class NightlyRun:
    """A nightly pipeline run, identified by its load timestamp.

    Each stage writes a report and a completion marker under `<root>/runs/<load time>/`. The marker name includes a hash
    of the stage's config and its input and output file listings. A restarted run skips a stage only if the marker
    matches, so changing a timestamp, calendar or input reruns the dependent stages. Stages fully overwrite their
    output, so retrying after a partial failure is safe.
    """

    catalog: Catalog
    calendar: Calendar
    loaded_at: datetime
    checked_at: datetime

    def run(self, sources: Sources) -> DataFrame:
        """Run pending stages and return row counts per table and model, failed checks per model, and load ages."""
        catalog = self.catalog
        source_state = sources.database and sources.database.url, list_files(
            catalog.spark, sources.paths()
        )
        load_report = self._stage(
            "load",
            source_state,
            [RAW],
            lambda: load(catalog, sources, self.loaded_at),
            self._attach_raw,
        )

        raw_tables = {
            table: catalog.table(schemas.get_short_name(table), RAW)
            for table in schemas.RAW_TABLES
        }
        warehouse = Warehouse(catalog.spark, raw_tables.__getitem__, self.calendar)
        rebuild = partial(build.rebuild, catalog, warehouse)
        attach = partial(build.attach, catalog, warehouse)
        build_report = self._stage(
            "build", self.calendar, [RAW, MARTS], rebuild, attach
        )
        test_report = self._stage(
            "test",
            self.calendar,
            [RAW, MARTS],
            lambda: run_checks(WAREHOUSE_CHECKS, warehouse),
        )
        freshness_report = self._stage(
            "freshness",
            self.checked_at,
            [RAW],
            lambda: check_freshness(raw_tables, self.checked_at),
        )

        failure_counts = test_report.groupBy("model").agg(
            F.count_if(F.col("status") == "fail").alias("failed")
        )
        return union_all(
            [
                _summarize_stage("load", load_report, F.col("table_name"), "row_count"),
                _summarize_stage("build", build_report, F.col("model"), "row_count"),
                _summarize_stage("test", failure_counts, F.col("model"), "failed"),
                _summarize_stage(
                    "freshness",
                    freshness_report,
                    F.regexp_replace("table_name", "^shop_", ""),
                    "age_seconds",
                ),
            ]
        )

    def _attach_raw(self) -> None:
        for table in schemas.RAW_TABLES:
            self.catalog.attach(schemas.get_short_name(table), RAW)

    def _stage(
        self,
        name: str,
        config: object,
        layers: Sequence[str],
        execute: Callable[[], DataFrame],
        attach_outputs: Callable[[], None] = lambda: None,
    ) -> DataFrame:
        """Run or skip a stage and return its report. If skipped, `attach_outputs` registers its output in this session."""
        spark = self.catalog.spark
        root = self.catalog.root
        run_dir = f"runs/{self.loaded_at:%Y%m%dT%H%M%S}"

        def get_marker_name() -> str:
            paths = [
                f"{root}/{subdir}"
                for subdir in (*layers, f"{run_dir}/{name}")
                if Folder(spark, root).has(subdir)
            ]
            return f"{name}.{sha256(repr((config, list_files(spark, paths))).encode()).hexdigest()[:16]}.done"

        run_folder = Folder(spark, f"{root}/{run_dir}")
        if run_folder.has(name) and run_folder.has(get_marker_name()):
            logger.info("Stage %s was finished earlier", name)
            attach_outputs()
        else:
            execute().write.parquet(f"{root}/{run_dir}/{name}", mode="overwrite")
            run_folder.create_text(get_marker_name(), "")
        return spark.read.parquet(f"{root}/{run_dir}/{name}")


def _summarize_stage(
    stage: str, report: DataFrame, name_col: Column, value_col: str
) -> DataFrame:
    return report.select(
        F.lit(stage).alias("stage"),
        name_col.alias("name"),
        F.col(value_col).alias("value"),
    )
