"""Windowing and gap filling for daily and monthly time series."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
    lit,
    sequence,
)

from tillbook.functions.dates import calendar_months_between


def time_series_window(period: str, by: Sequence[str] = ()) -> WindowSpec:
    """Return an ordered window over a time series already aggregated to one row per period.

    Partition size is bounded by the number of calendar periods, regardless of input volume.
    """
    return Window.partitionBy(*by).orderBy(period)


def fill_gaps(
    series: DataFrame,
    period: Literal["day", "month"],
    by: Sequence[str] = (),
    until: Column | None = None,
) -> DataFrame:
    """Add the periods that are missing from each series, filling their measure columns with 0.

    A series runs from its first period to ``until``, which defaults to its own last period.
    """
    next_period = lead(period).over(time_series_window(period, by))
    span_end = coalesce(date_sub(next_period, 1), period if until is None else until)
    spans = series.withColumn("_last", span_end).withColumnRenamed(period, "_first")
    steps = (
        datediff("_last", "_first")
        if period == "day"
        else calendar_months_between("_first", "_last")
    )
    filled = spans.withColumn("_step", explode(sequence(lit(0), steps)))
    add_periods = date_add if period == "day" else add_months
    measures = [name for name in series.columns if name not in (*by, period)]
    return filled.select(
        *by,
        add_periods("_first", "_step").alias(period),
        *[expr(f"IF(_step = 0, {name}, 0) AS {name}") for name in measures],
    )
