"""Arithmetic helpers that implement the rounding rules of the feature tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, try_divide

MONEY_TYPE = "decimal(16,2)"
MONEY_SUM_TYPE = "decimal(26,2)"


def floor_div(value: Column, divisor: int) -> Column:
    """Return the integer quotient, rounded towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of an amount column."""
    return F.sum(amount).cast(MONEY_SUM_TYPE)


def money_divide(total: Column, count: Column) -> Column:
    """Return `total / count` rounded half-up to cents, or null if `count` is zero.

    The quotient keeps 14 decimal places until it is rounded. Spark's decimal `avg` keeps only six, so on
    very large groups it can round a value just under half a cent upwards.
    """
    return F.round(try_divide(total.cast(MONEY_SUM_TYPE), count), 2)


def money_mean(amount: Column | str) -> Column:
    """Return the mean of an amount column, rounded half-up to cents."""
    return money_divide(F.sum(amount), F.count(amount)).cast(MONEY_TYPE)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Compute `numerator / denominator * 100` in doubles, in that order, rounded half-up to two decimal places."""
    return F.round(numerator / denominator * 100, 2)
