"""Helpers for missing values, clipping, ratios and rounding. Both null and NaN count as missing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    expr,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def is_missing(value: Column | str) -> Column:
    return isnull(value) | isnan(value)


def null_if_missing(value: Column | str) -> Column:
    """Cast to double and replace NaN with null so aggregates skip missing values."""
    return nanvl(as_column(value).cast("double"), lit(None))


def null_if_missing_sql(name: str) -> str:
    """Return ``null_if_missing`` as SQL. Expressions over dozens of columns are much faster to build as one string."""
    return f"nanvl(DOUBLE({quoted(name)}), NULL)"


def to_double_array(column_names: Sequence[str]) -> Column:
    return expr(
        f"array({', '.join(f'DOUBLE({quoted(name)})' for name in column_names)})"
    )


def double_sql(value: float) -> str:
    return f"({float(value)!r}D)" if math.isfinite(value) else f"DOUBLE('{value}')"


def fill_missing(value: Column | str, fill_value: float = 0.0) -> Column:
    return coalesce(null_if_missing(value), lit(fill_value))


def null_if_not_finite(value: Column) -> Column:
    """Replace NaN and infinities with null. This also covers JSON numbers that overflow a double."""
    return when(F.abs(value) < float("inf"), value)


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded(value: Column | str, digits: int = 4) -> Column:
    """Round half to even. Published scores and metrics use four decimal places."""
    return bround(value, digits)


def in_cents(amount: Column | str) -> Column:
    """Convert an amount to cents, giving a whole number if the amount has at most two decimal places.

    Whole numbers sum exactly as doubles, so totals do not depend on partitioning and fully refunded
    purchases net to exactly zero. Higher-precision amounts keep their fractional cents.
    """
    amount = as_column(amount)
    rounded_cents = rint(amount * 100)
    return when(rounded_cents / 100 == amount, rounded_cents).otherwise(amount * 100)


def mean_of_cents(total_cents: Column | str, count: Column | str) -> Column:
    """Compute the mean amount from a total in cents, or null if the count is zero."""
    return try_divide(total_cents, as_column(count) * 100.0)
