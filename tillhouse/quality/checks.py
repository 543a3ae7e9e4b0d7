"""Declarative data quality checks, and a runner that counts their failures in a single pass.

Running checks separately would scan each table many times and require a join per relationship. Instead, each key check
defines what a row contributes to a grouping key and how to compute failures from that key's totals. Each table is then
scanned once and all checks share one aggregation, where partial aggregation reduces a hot key to one row per task.
Row-level checks add only their failing rows to that aggregation.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from itertools import chain
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import to_money
from tillhouse.operators.combine import union_all
from tillhouse.quality.violations import ONE_CENT
from tillhouse.session import create_local_df


@dataclass(frozen=True)
class KeyContribution:
    """A model's per-row `own` and `other` amounts, summed by the grouping key `value`. Null keys are ignored."""

    model: str
    value: Column
    own: Column | int | None = 1
    other: Column | int | None = None


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on one column of a model."""

    name: ClassVar[str]
    model: str
    column: str

    @property
    def needs(self) -> set[str]:
        """The models that the check depends on."""
        return {self.model}


class RowCheck(Check):
    """A check that evaluates each row independently and counts the failing rows."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""


class KeyCheck(Check):
    """A check that groups rows by key and counts the failures in each group."""

    @abstractmethod
    def tallies(self) -> list[KeyContribution]:
        """Return each input model's contribution to the aggregation."""

    @abstractmethod
    def failures(self) -> str:
        """Return a SQL expression that computes a key's failure count from its `own` and `other` totals."""


class NotNull(RowCheck):
    """Counts the rows in which the column is null."""

    name = "not_null"

    def fails(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class Expression(RowCheck):
    """Counts the rows for which a SQL condition is false."""

    name = "expression"
    condition: str

    def fails(self) -> Column:
        return ~F.expr(self.condition)


class Unique(KeyCheck):
    """Counts the values that occur more than once."""

    name = "unique"

    def tallies(self) -> list[KeyContribution]:
        return [KeyContribution(self.model, F.col(self.column))]

    def failures(self) -> str:
        return "if(own > 1, 1, 0)"


@dataclass(frozen=True)
class AcceptedValues(KeyCheck):
    """Counts the distinct values that are not in the accepted list."""

    name = "accepted_values"
    values: tuple[str, ...]

    def tallies(self) -> list[KeyContribution]:
        value = F.col(self.column)
        return [KeyContribution(self.model, F.when(~value.isin(*self.values), value))]

    def failures(self) -> str:
        return "1"


@dataclass(frozen=True)
class Relationship(KeyCheck):
    """Counts the rows whose foreign key has no match in the parent column. Both columns must have the same type."""

    name = "relationships"
    parent: str
    parent_column: str

    @property
    def needs(self) -> set[str]:
        return {self.model, self.parent}

    def tallies(self) -> list[KeyContribution]:
        return [
            KeyContribution(self.model, F.col(self.column)),
            KeyContribution(self.parent, F.col(self.parent_column), own=None, other=1),
        ]

    def failures(self) -> str:
        return "if(other IS NULL, own, 0)"


@dataclass(frozen=True)
class Reconcile(KeyCheck):
    """Counts the keys whose amount differs from the sum of their rows in `details` by more than `tolerance`."""

    name = "reconcile"
    details: str
    key: str
    tolerance: Decimal = ONE_CENT

    @property
    def needs(self) -> set[str]:
        return {self.model, self.details}

    def tallies(self) -> list[KeyContribution]:
        key = F.col(self.key)
        cents = to_money(F.col(self.column)) * 100
        return [
            KeyContribution(self.model, key, own=cents),
            KeyContribution(self.details, key, own=None, other=cents),
        ]

    def failures(self) -> str:
        return f"if(abs(own - other) > {self.tolerance * 100}, 1, 0)"


def run_checks(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check with its `failures` count and a pass/fail `status`. All checks run even if some fail."""
    contributions = defaultdict(list)
    predicates = defaultdict(dict)
    check_ids_by_sql = defaultdict(list)
    for check_id, check in enumerate(checks):
        if isinstance(check, RowCheck):
            predicates[check.model][check_id] = check.fails()
        else:
            check_ids_by_sql[check.failures()].append(check_id)
            for contribution in check.tallies():
                contributions[contribution.model].append((check_id, contribution))

    key_totals = (
        union_all(
            _build_check_rows(tables[model], contributions[model], predicates[model])
            for model in {**contributions, **predicates}
        )
        .groupBy("check_id", "number", "text")
        .agg(F.sum("own").alias("own"), F.sum("other").alias("other"))
    )
    failures = F.coalesce(
        *[
            F.when(F.col("check_id").isin(ids), F.expr(sql))
            for sql, ids in check_ids_by_sql.items()
        ],
        "own",
    )
    failed_ids = F.expr(
        "IF(check_id IS NULL, CAST(split(text, ',') AS array<int>), array(check_id))"
    )
    failed_groups = (
        key_totals.withColumn("failures", failures)
        .where("failures > 0")
        .withColumn("check_id", F.explode(failed_ids))
    )
    failure_counts = failed_groups.groupBy("check_id").agg(
        F.sum("failures").alias("failures")
    )

    check_metadata = create_local_df(
        failure_counts.sparkSession,
        [
            (check_id, check.model, check.name, check.column)
            for check_id, check in enumerate(checks)
        ],
        "check_id int, model string, check_name string, column_name string",
    )
    report = (
        check_metadata.join(failure_counts, "check_id", "left")
        .drop("check_id")
        .fillna({"failures": 0})
    )
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )


def _build_check_rows(
    df: DataFrame,
    contributions: Sequence[tuple[int, KeyContribution]],
    rules: Mapping[int, Column],
) -> DataFrame:
    """Emit a row per contribution, keyed by `number` or `text`, and a null-`check_id` row listing failed row checks."""
    null_bigint = F.expr("CAST(NULL AS bigint)")
    null_string = F.expr("CAST(NULL AS string)")
    key_types = df.select(
        *[contribution.value for _, contribution in contributions]
    ).dtypes
    rows = []
    for (check_id, contribution), (_, data_type) in zip(
        contributions, key_types, strict=True
    ):
        is_integer = data_type in ("int", "bigint")
        key_columns = (
            (contribution.value.cast("bigint"), null_string)
            if is_integer
            else (null_bigint, contribution.value.cast("string"))
        )
        rows.append(
            [
                F.lit(check_id),
                *key_columns,
                *[
                    F.lit(amount).cast("bigint")
                    for amount in (contribution.own, contribution.other)
                ],
            ]
        )
    if rules:
        failed_ids = F.concat_ws(
            ",",
            *[
                F.when(predicate, str(check_id))
                for check_id, predicate in rules.items()
            ],
        )
        failed_ids_or_null = F.when(reduce(or_, rules.values()), failed_ids)
        rows.append(
            [
                F.expr("CAST(NULL AS int)"),
                null_bigint,
                failed_ids_or_null,
                F.expr("1L"),
                null_bigint,
            ]
        )
    stacked = F.stack(F.lit(len(rows)), *chain(*rows)).alias(
        "check_id", "number", "text", "own", "other"
    )
    return df.select(stacked).where("number IS NOT NULL OR text IS NOT NULL")
