"""The seventeen warehouse models and their dependencies."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import CALENDAR
from tillhouse.models import intermediate, marts, staging
from tillhouse.operators.timeseries import Calendar, build_date_spine
from tillhouse.session import cached
from tillhouse.sources.tables import read_table
from tillhouse.storage.catalog import INTERMEDIATE, MARTS, STAGING
from tillhouse.storage.files import Folder

# Maps each calendar-dependent mart to the column whose metadata records the calendar it was built for.
_MART_DATE_KEYS = {
    "dim_dates": "date_key",
    "fct_order_items": "order_date_key",
    "fct_orders": "order_date_key",
}


@dataclass(frozen=True)
class Model:
    """A named transformation of upstream models or raw tables. Marts are materialized as tables; the rest are views."""

    name: str
    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    @property
    def is_table(self) -> bool:
        """Whether the model is materialized as a table."""
        return self.layer == MARTS


def define_models(spark: SparkSession, calendar: Calendar) -> list[Model]:
    """Return all models in dependency order."""
    build_daily_rates = partial(intermediate.fx_daily_rates, calendar=calendar)
    enrichment_inputs = ("stg_order_items", "stg_orders", "int_fx_daily_rates")
    return [
        Model("stg_customers", STAGING, staging.customers, ("shop_customers",)),
        Model("stg_products", STAGING, staging.products, ("shop_products",)),
        Model("stg_orders", STAGING, staging.orders, ("shop_orders",)),
        Model("stg_order_items", STAGING, staging.order_items, ("shop_order_items",)),
        Model("stg_web_events", STAGING, staging.web_events, ("web_events",)),
        Model(
            "stg_marketing_spend",
            STAGING,
            staging.marketing_spend,
            ("marketing_spend",),
        ),
        Model("stg_fx_rates", STAGING, staging.fx_rates, ("fx_rates",)),
        Model("int_fx_daily_rates", INTERMEDIATE, build_daily_rates, ("stg_fx_rates",)),
        Model(
            "int_order_items_enriched",
            INTERMEDIATE,
            intermediate.order_items_enriched,
            enrichment_inputs,
        ),
        Model("dim_customers", MARTS, marts.dim_customers, ("stg_customers",)),
        Model("dim_products", MARTS, marts.dim_products, ("stg_products",)),
        Model(
            "dim_dates",
            MARTS,
            lambda: marts.dim_dates(build_date_spine(spark, calendar)),
            (),
        ),
        Model("dim_channels", MARTS, marts.dim_channels, ("stg_marketing_spend",)),
        Model(
            "fct_order_items",
            MARTS,
            marts.fct_order_items,
            ("int_order_items_enriched",),
        ),
        Model("fct_orders", MARTS, marts.fct_orders, ("int_order_items_enriched",)),
        Model(
            "fct_marketing_spend",
            MARTS,
            marts.fct_marketing_spend,
            ("stg_marketing_spend",),
        ),
        Model("fct_web_events", MARTS, marts.fct_web_events, ("stg_web_events",)),
    ]


class Warehouse:
    """Provides models and raw tables by name as lazy DataFrames. Only the raw tables a model depends on are read."""

    def __init__(
        self,
        spark: SparkSession,
        read_raw: Callable[[str], DataFrame],
        calendar: Calendar = CALENDAR,
    ) -> None:
        self.models = define_models(spark, calendar)
        self._calendar = calendar
        self._read_raw = read_raw
        self._tables: dict[str, DataFrame] = {}
        self._stored: dict[str, Callable[[], DataFrame]] = {}

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
    ) -> "Warehouse":
        """Create a warehouse that computes every model from the raw tables in `data_dir`."""
        return cls(spark, partial(read_table, spark, data_dir), calendar)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, calendar: Calendar | None = None
    ) -> "Warehouse":
        """Create a warehouse like `over`, but read fully written marts from `data_dir` instead of recomputing them.

        Reading a mart built for a different `calendar` raises ValueError. The check is skipped if `calendar` is None.
        """

        def read_mart(name: str) -> DataFrame:
            mart = spark.read.parquet(f"{data_dir}/{MARTS}/{name}")
            mart_calendar = (
                mart.schema[_MART_DATE_KEYS[name]].metadata.get("calendar")
                if name in _MART_DATE_KEYS
                else None
            )
            if calendar and mart_calendar not in (None, str(calendar)):
                raise ValueError(
                    f"{name} in {data_dir} was built for the calendar {mart_calendar}, not for {calendar}"
                )
            return mart

        warehouse = cls.over(spark, data_dir, calendar or CALENDAR)
        marts_dir = Folder(spark, f"{data_dir}/{MARTS}")
        completed_marts = [
            name for name in marts_dir.names() if marts_dir.has(f"{name}/_SUCCESS")
        ]
        warehouse._stored = {name: partial(read_mart, name) for name in completed_marts}
        return warehouse

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            model = next((model for model in self.models if model.name == name), None)
            if name in self._stored:
                self._tables[name] = self._stored[name]()
            else:
                self._tables[name] = (
                    model.build(*self.tables(*model.inputs))
                    if model
                    else self._read_raw(name)
                )
        return self._tables[name]

    def __setitem__(self, name: str, published_df: DataFrame) -> None:
        """Use a model's published table or view for subsequent lookups."""
        self._tables[name] = published_df

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named models or raw tables in the order requested."""
        return [self[name] for name in names]

    def is_stored(self, name: str) -> bool:
        """Return whether the mart was already materialized when the warehouse was opened."""
        return name in self._stored

    def stamped(self, model: Model) -> DataFrame:
        """Return a model's DataFrame for writing, adding calendar metadata if it is a calendar-dependent mart."""
        if model.name not in _MART_DATE_KEYS:
            return self[model.name]
        return self[model.name].withMetadata(
            _MART_DATE_KEYS[model.name], {"calendar": str(self._calendar)}
        )

    def sharing_lines(self) -> AbstractContextManager:
        """Return a context manager that caches the enriched order items, so they and both order facts share one join."""
        if self.is_stored("fct_order_items") and self.is_stored("fct_orders"):
            return nullcontext()
        return cached(self["int_order_items_enriched"])


def inputs(
    spark: SparkSession, data_dir: str, *names: str, calendar: Calendar | None = None
) -> list[DataFrame]:
    """Load the named models or raw tables from `data_dir`, using materialized marts where available."""
    return Warehouse.open(spark, data_dir, calendar).tables(*names)
