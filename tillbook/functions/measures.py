"""Sales, ratio and growth measures. Amounts are exact decimals; only ratios are doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    negative,
    struct,
    try_divide,
    when,
)

from tillbook.functions.columns import as_column


def line_sales() -> Column:
    """Return quantity times unit price, unrounded."""
    return expr("quantity * unit_price")


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``; return 0 if there are no non-null values."""
    filtered_value = value if where is None else when(where, as_column(value))
    return coalesce(F.sum(filtered_value), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide ``numerator`` by ``denominator``, returning null on division by zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return safe_divide(numerator, denominator) * 100


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is zero or null."""
    return percent(as_column(current) - as_column(previous), previous)


def trend_direction(current: Column | str, previous: Column | str) -> Column:
    """Return the dashboard trend indicator: 'up', 'down' or 'flat'; null if an input is null."""
    current = as_column(current)
    previous = as_column(previous)
    return (
        when(current > previous, "up")
        .when(current < previous, "down")
        .when(current == previous, "flat")
    )


def max_by_weight(value: Column | str, weight: Column | str) -> Column:
    """Aggregate to the non-null ``value`` with the highest weight, taking the smallest on ties."""
    value = as_column(value)
    sort_key = struct(negative(weight).alias("weight"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def finite_or_null(value: Column | str) -> Column:
    """Cast ``value`` to double, replacing NaN and infinities with null."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < float("inf"), number)
