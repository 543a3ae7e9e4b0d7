"""Violation queries for debugging failed checks. An empty result is a pass. Only `not_null` flags null values."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import to_money, money_sum
from tillhouse.storage.workspace import materialize

ONE_CENT = Decimal("0.01")


def find_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Return the values that occur more than once, with their counts in `n_records`."""
    return _count_by_value(df.where(F.col(column).isNotNull()), column).where(
        F.col("n_records") > 1
    )


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows in which the column is null."""
    return df.where(F.col(column).isNull())


def accepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[object]
) -> DataFrame:
    """Return the values that are not in `accepted_values`, with their counts in `n_records`."""
    return _count_by_value(df.where(~F.col(column).isin(*accepted_values)), column)


def find_orphans(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the child rows whose foreign key has no match in the parent.

    Only distinct keys are anti-joined with the parent. The missing keys are usually few enough to broadcast in the
    semi join, which avoids shuffling the child on a potentially skewed key.
    """
    child_keys = child.select(column).where(F.col(column).isNotNull()).distinct()
    missing_keys = child_keys.join(
        parent.select(F.col(parent_column).alias(column)), column, "left_anti"
    )
    return child.join(
        materialize(missing_keys, "missing-keys"), column, "left_semi"
    ).select(*child.columns)


def find_rule_violations(df: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Return each row once per SQL condition it violates, with the condition in `rule`. All rules share one scan."""
    violated_rules = F.array_compact(
        F.array(*[F.when(~F.expr(rule), rule) for rule in rules])
    )
    invalid_rows = df.where(" OR ".join(f"NOT ({rule})" for rule in rules))
    return invalid_rows.select(F.explode(violated_rules).alias("rule"), *df.columns)


def find_amount_mismatches(
    orders: DataFrame,
    items: DataFrame,
    join_key: str,
    amount_column: str,
    tolerance: Decimal = ONE_CENT,
) -> DataFrame:
    """Return orders whose amount differs from their item total by more than `tolerance`. Unmatched keys are ignored."""
    item_totals = items.groupBy(join_key).agg(
        money_sum(amount_column).alias("items_total")
    )
    joined_totals = orders.select(
        join_key, to_money(F.col(amount_column)).alias("order_total")
    ).join(item_totals, join_key)
    return joined_totals.where(
        F.abs(F.col("order_total") - F.col("items_total")) > tolerance
    )


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("n_records"))
