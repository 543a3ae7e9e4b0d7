"""Restatement of the order fact table when later pulls from the FX rate service correct earlier quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import Period, key_date
from tillhouse.incremental.orders import (
    apply_fact_changes,
    diff_order_fact,
    order_fact_table,
)
from tillhouse.models import staging
from tillhouse.models.intermediate import fx_daily_rates, order_items_enriched
from tillhouse.models.marts import fct_orders
from tillhouse.operators.changes import diff_snapshots, get_latest_records
from tillhouse.operators.keyset import key_set
from tillhouse.operators.timeseries import Calendar
from tillhouse.sources import rate_feed
from tillhouse.storage.versioned import VersionedTable
from tillhouse.storage.workspace import materialize, release

_QUOTE_KEY = ["rate_date", "quote_currency"]
_QUOTES_SCHEMA = "rate_date date, quote_currency string, rate_to_usd double"
_REPORT_SCHEMA = (
    "order_id bigint, order_date_key int, currency_code string, old_usd decimal(20,2), new_usd decimal(20,2), "
    "old_local decimal(20,2), new_local decimal(20,2)"
)


def apply_quote_corrections(quotes: DataFrame, payloads: DataFrame) -> DataFrame:
    """Upsert the latest pulled rate per date and currency, replacing all matching quotes. Static rates are ignored."""
    pulled_rates = staging.fx_rates(
        rate_feed.select_best_quotes(payloads).where(F.isnotnull("payload_id")),
        keep=["pull_date"],
    )
    corrections = get_latest_records(
        pulled_rates.dropna(subset=["rate_date", "rate_to_usd"]),
        _QUOTE_KEY,
        ["pull_date", "rate_to_usd"],
    )
    corrections = materialize(
        corrections.select(*_QUOTE_KEY, "rate_to_usd"), "corrections"
    )
    return (
        quotes.select(corrections.columns)
        .join(corrections, _QUOTE_KEY, "left_anti")
        .unionByName(corrections)
    )


class RestatedFact:
    """The order fact table, the quotes used to compute it, and a report of the last restatement that changed it."""

    def __init__(
        self, spark: SparkSession, base_dir: str, calendar: Calendar, period: Period
    ) -> None:
        self._calendar = calendar
        self.fact = order_fact_table(spark, f"{base_dir}/fct_orders", period)
        self.quotes = VersionedTable(
            spark, f"{base_dir}/quotes", _QUOTES_SCHEMA, F.col("quote_currency"), 1
        )
        self.report = VersionedTable(
            spark,
            f"{base_dir}/report",
            _REPORT_SCHEMA,
            key_date(F.col("order_date_key")),
            period,
        )

    def start(self, orders: DataFrame, lines: DataFrame, quotes: DataFrame) -> None:
        """Create the fact table using the given quotes if it does not exist."""
        if not self.fact.exists:
            self.quotes.overwrite(quotes)
            self.fact.commit(
                fct_orders(
                    order_items_enriched(
                        lines, orders, fx_daily_rates(quotes, self._calendar)
                    )
                )
            )

    def restate(self, orders: DataFrame, lines: DataFrame, quotes: DataFrame) -> None:
        """Recompute orders for the dates and currencies whose rates change under the new quotes.

        The report is written first and the quotes last, so retrying an interrupted run finds the same changes or none.
        """
        old_rates, new_rates = (
            fx_daily_rates(version, self._calendar)
            for version in (self.quotes.read(), quotes)
        )
        new_rates = materialize(new_rates, "daily-rates")
        changed_keys = diff_snapshots(
            _rates_by_day(old_rates), _rates_by_day(new_rates), "day", ["rates"]
        ).select("day.*")
        with key_set(changed_keys) as rate_keys, key_set(
            rate_keys.pick(orders).select("order_id")
        ) as affected_ids:
            restated = fct_orders(
                order_items_enriched(
                    affected_ids.pick(lines), affected_ids.pick(orders), new_rates
                )
            )
            changes = materialize(
                diff_order_fact(affected_ids.pick(self.fact.read()), restated),
                "changes",
            )
        if not changes.isEmpty():
            units, sides = ("usd", "local"), ("old", "new")
            amount_exprs = [
                f"{side}.gross_amount_{unit} AS {side}_{unit}"
                for unit in units
                for side in sides
            ]
            self.report.overwrite(
                changes.selectExpr(
                    "order_id", "new.order_date_key", "new.currency_code", *amount_exprs
                )
            )
            apply_fact_changes(self.fact, changes)
        self.quotes.overwrite(quotes)
        release(new_rates, changes)


def _rates_by_day(daily_rates: DataFrame) -> DataFrame:
    rate_key = F.struct(
        F.col("rate_date").alias("order_date"), F.col("currency").alias("currency_code")
    ).alias("day")
    return daily_rates.groupBy(rate_key).agg(
        F.sort_array(F.collect_list(F.struct("rate_to_usd"))).alias("rates")
    )
