"""Publish warehouse models, optionally gated by data quality checks."""

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import to_money, money_sum
from tillhouse.models.warehouse import Model, Warehouse
from tillhouse.operators.combine import union_all
from tillhouse.quality.checks import Check, run_checks
from tillhouse.session import run_in_parallel, create_local_df, materialize_locally
from tillhouse.storage.catalog import Catalog

logger = logging.getLogger(__name__)

_AMOUNT_COLUMNS = ("gross_amount_usd", "spend_usd")


def rebuild(catalog: Catalog, warehouse: Warehouse) -> DataFrame:
    """Publish and describe all models, joining order lines to orders only once."""
    with warehouse.sharing_lines():
        publish(catalog, warehouse, warehouse.models)
        return materialize_locally(describe(warehouse, warehouse.models))


def publish(catalog: Catalog, warehouse: Warehouse, models: Sequence[Model]) -> None:
    """Replace the views and tables of the given models. The warehouse then reads those models from the catalog."""
    for model in models:
        if not model.is_table:
            warehouse[model.name] = catalog.publish_view(
                warehouse[model.name], model.name, model.layer
            )
    tables = [model for model in models if model.is_table]
    writes = [
        partial(
            catalog.publish_table, warehouse.stamped(model), model.name, model.layer
        )
        for model in tables
    ]
    for model, published_df in zip(
        tables, run_in_parallel(catalog.spark, writes), strict=True
    ):
        warehouse[model.name] = published_df


def attach(catalog: Catalog, warehouse: Warehouse) -> None:
    """Open a warehouse built by an earlier session, recreating its views and attaching its existing tables."""
    publish(
        catalog, warehouse, [model for model in warehouse.models if not model.is_table]
    )
    for model in warehouse.models:
        if model.is_table:
            warehouse[model.name] = catalog.attach(model.name, model.layer)


def describe(warehouse: Warehouse, models: Sequence[Model]) -> DataFrame:
    """Return each model's materialization, row count and USD total. Totals must reconcile across layers."""

    def compute_stats(model: Model) -> DataFrame:
        df = warehouse[model.name]
        amount_cols = [column for column in _AMOUNT_COLUMNS if column in df.columns]
        # A model without amounts is only counted, so Spark can share its scan with another count of the same files.
        total_usd = (
            money_sum(F.coalesce(*amount_cols))
            if amount_cols
            else to_money(F.lit(None))
        )
        return df.agg(
            F.lit(model.name).alias("model"),
            F.lit(model.layer).alias("layer"),
            F.lit("table" if model.is_table else "view").alias("materialized"),
            F.count("*").alias("row_count"),
            total_usd.alias("amount_usd"),
        )

    return union_all(compute_stats(model) for model in models)


def publish_with_checks(
    catalog: Catalog, warehouse: Warehouse, checks: Sequence[Check]
) -> DataFrame:
    """Publish and check the models in dependency order, and report each as `passed`, `failed` or `skipped`.

    Models downstream of a failed or skipped model are skipped and keep their previous output. Checks that depend on a
    skipped model are also skipped. A failed model is still published so that its failing rows can be inspected.
    """
    status: dict[str, str] = {}
    checks_run, checks_failed = Counter(), Counter()
    for level in _group_by_dependency_level(warehouse):
        for model in level:
            is_blocked = any(
                status.get(name) in ("failed", "skipped") for name in model.inputs
            )
            status[model.name] = "skipped" if is_blocked else "passed"
        publish(
            catalog,
            warehouse,
            [model for model in level if status[model.name] != "skipped"],
        )

        built = {name for name, outcome in status.items() if outcome != "skipped"}
        runnable_checks = [
            check
            for model in level
            for check in checks
            if check.model == model.name and check.needs <= built
        ]
        for result in (
            run_checks(runnable_checks, warehouse).collect() if runnable_checks else []
        ):
            checks_run[result.model] += 1
            if result.failures:
                logger.warning(
                    "%s.%s fails %s %d times",
                    result.model,
                    result.column_name,
                    result.check_name,
                    result.failures,
                )
                checks_failed[result.model] += 1
                status[result.model] = "failed"
    report = [
        (name, outcome, checks_run[name], checks_failed[name])
        for name, outcome in status.items()
    ]
    return create_local_df(
        catalog.spark,
        report,
        "model string, status string, checks_run int, checks_failed int",
    )


def _group_by_dependency_level(warehouse: Warehouse) -> Iterator[list[Model]]:
    """Yield groups of models in topological order. Each group depends only on raw tables and earlier groups."""
    models = {model.name: model for model in warehouse.models}
    sorter = TopologicalSorter(
        {name: models.keys() & model.inputs for name, model in models.items()}
    )
    sorter.prepare()
    while sorter.is_active():
        ready = sorter.get_ready()
        yield [models[name] for name in ready]
        sorter.done(*ready)
