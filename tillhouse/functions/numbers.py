"""Helpers for counts and monetary amounts. Amounts are always decimals, so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"

# The widest rate type whose product with an amount fits Spark's 38-digit precision limit without losing scale.
RATE_TYPE = "decimal(17,8)"


def to_integer(value: Column) -> Column:
    """Cast a number or a numeric string such as `12.0` to bigint. Fractions are rounded, not truncated."""
    is_integer_type = F.typeof(value).isin("int", "bigint")
    return F.when(is_integer_type, value.cast("bigint")).otherwise(
        value.cast("decimal(19,0)").cast("bigint")
    )


def to_money(amount: Column) -> Column:
    """Cast an amount to `MONEY_TYPE`, rounding half away from zero to cents."""
    return amount.cast(MONEY_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts as `MONEY_TYPE`, returning null if there are no non-null values."""
    return to_money(F.sum(amount))


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TYPE`, replacing null with 0."""
    return to_money(F.coalesce(amount, F.lit(0)))


def line_amount() -> Column:
    """Compute the order line amount in USD as quantity times the unit price charged."""
    return to_money(F.col("quantity") * F.col("unit_price_usd"))


def to_decimal_rate(rate: Column) -> Column:
    """Cast a rate to eight decimal places. The cast is slow, so apply it before joining rates to sales."""
    return rate.cast(RATE_TYPE)


def convert(amount: Column, rate: Column) -> Column:
    """Convert an amount at the given rate. The product with `to_decimal_rate(rate)` is exact until rounded to cents."""
    return to_money(to_money(amount) * to_decimal_rate(rate))


def cost_per(amount: Column, count: Column) -> Column:
    """Return the amount per unit rounded to cents, or 0 if the count is null or not positive."""
    return to_money(F.when(count > 0, amount / count).otherwise(0))
