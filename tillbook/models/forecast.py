"""Forecast four weeks of daily sales for each market.

Most markets are too small to estimate their own seasonality, so all use the shop-wide pattern. A
forecast is the shop's expected invoice line count for the day, times the market's share of lines,
times its median sales per line. Using line counts and a median makes it robust to bulk orders and
data entry errors. The full history is used with slowly decaying weights, so a market with sparse
sales falls back to its long-run share. Only shop-wide daily counts are collected to the driver.
"""

from collections.abc import Sequence
from itertools import starmap
from math import exp

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    date_add,
    date_sub,
    datediff,
    expr,
    percentile,
    transform,
    zeroifnull,
)

from tillbook.functions.columns import alias_columns, single_row_df
from tillbook.functions.dates import to_day
from tillbook.functions.measures import safe_divide, total
from tillbook.models.evaluation import Backtest
from tillbook.operators.cleaning import drop_nulls
from tillbook.operators.joins import collect_literal
from tillbook.operators.sales import DAYS_IN_52_WEEKS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import write_table

HORIZON_DAYS = 28
# The window for estimating the shop-wide level, and the age at which a day's weight decays to 1/8.
LEVEL_DAYS, FADING_DAYS = 28, 91
# Additive smoothing for last year's line counts, which dampens noise in low counts.
SMOOTHING_LINES = 10
# Prior odds that the shop is closed on a given day, before observing its line count.
HOLIDAY_ODDS = 0.02


def forecast_line_counts(
    history: pd.Series, last_year_offsets: Sequence[int]
) -> list[float]:
    """Forecast shop-wide line counts from day 1 onwards, given the history through day 0.

    The recent level is scaled by last year's seasonality, if available, and a day-of-week factor.
    ``last_year_offsets`` holds the day offset of each forecast date one year earlier. If that date
    had no lines, the probability of closing again increases with the day's typical volume.
    """
    weekday_factors = history.groupby(history.index % 7).mean() / (history.mean() or 1)
    weekday_factors = weekday_factors.reindex(range(7), fill_value=1.0)
    adjusted = history / weekday_factors[history.index % 7].to_numpy()
    rolling_median = adjusted.rolling(7, center=True, min_periods=1).median()
    level = adjusted.loc[1 - LEVEL_DAYS :].mean()
    level_last_year = adjusted.loc[
        1 - LEVEL_DAYS - DAYS_IN_52_WEEKS : -DAYS_IN_52_WEEKS
    ].mean()

    def forecast_day(day: int, last_year_offset: int) -> float:
        p_open, seasonal_factor = 1.0, 1.0
        if history.get(last_year_offset) == 0:
            p_zero_if_open = exp(
                -rolling_median[last_year_offset]
                * weekday_factors[last_year_offset % 7]
                / SMOOTHING_LINES
            )
            p_open = p_zero_if_open / (p_zero_if_open + HOLIDAY_ODDS)
        if pd.notna(level_last_year):
            count_last_year = rolling_median[day - DAYS_IN_52_WEEKS]
            seasonal_factor = (count_last_year + SMOOTHING_LINES) / (
                level_last_year + SMOOTHING_LINES
            )
        return p_open * level * seasonal_factor * weekday_factors[day % 7]

    return (
        pd.Series(starmap(forecast_day, enumerate(last_year_offsets, 1)))
        .fillna(0.0)
        .tolist()
    )


def aggregate_daily_market_sales(lines: DataFrame) -> DataFrame:
    """Aggregate ``sales`` and ``lines`` by country and ``day``, and materialize the result."""
    return materialize(
        drop_nulls(lines, "country", "invoice_date")
        .groupBy("country", to_day("invoice_date").alias("day"))
        .agg(F.sum("sales").alias("sales"), F.count("*").alias("lines"))
    )


def _decay_weight(offset: Column | int) -> Column | float:
    return (1 - offset / FADING_DAYS) ** -3


def forecast_after(daily_sales: DataFrame, origin: Column) -> DataFrame:
    """Return a ``forecast`` per country and day after ``origin``, using only data up to it."""
    train_df = daily_sales.withColumn("offset", datediff("day", origin)).where(
        "offset <= 0"
    )
    counts = dict(train_df.groupBy("offset").agg(F.sum("lines")).collect())
    offsets = range(min(counts, default=0), 1)
    history = pd.Series(
        [counts.get(day, 0) for day in offsets], index=offsets, dtype=float
    )

    weighted_lines = col("lines") * _decay_weight(col("offset"))
    share = F.sum(weighted_lines) / (
        sum(count * _decay_weight(day) for day, count in counts.items()) or 1
    )
    # The exact median buffers at most one value per day for each market, so memory is bounded.
    sales_per_line = percentile(
        safe_divide("sales", "lines"), 0.5, ceil(weighted_lines * 1e4)
    )
    last_year_offsets = transform(
        expr(f"sequence(1, {HORIZON_DAYS})"),
        lambda day: datediff(add_months(date_add(origin, day), -12), origin),
    )
    (last_year_offsets,) = single_row_df(
        daily_sales.sparkSession, days=last_year_offsets
    ).first()
    line_counts_sql = ", ".join(
        f"{count!r}D" for count in forecast_line_counts(history, last_year_offsets)
    )
    return (
        train_df.groupBy("country")
        .agg((share * sales_per_line).alias("rate"))
        .selectExpr("country", "rate", f"posexplode(array({line_counts_sql}))")
        .select(
            "country",
            date_add(origin, col("pos") + 1).alias("day"),
            expr("rate * col AS forecast"),
        )
    )


def backtest_forecast(lines: DataFrame, output_dir: str) -> Backtest:
    """Backtest on the latest four weeks and write the next four to ``sales_forecast``.

    Total absolute error is reported for the model and two baselines: a zero forecast and a
    seasonal naive forecast that repeats each market's last week.
    """
    daily_sales = aggregate_daily_market_sales(lines)
    last_day = collect_literal(daily_sales, F.max("day"))
    origin = date_sub(last_day, HORIZON_DAYS)
    write_table(forecast_after(daily_sales, last_day), output_dir, "sales_forecast")

    weeks_ahead = ceil(datediff("day", origin) / 7).cast("int")
    baseline_df = daily_sales.selectExpr(
        "country", "day AS like_day", "sales AS repeated"
    )
    holdout_df = materialize(
        forecast_after(daily_sales, origin)
        .withColumn("like_day", date_sub("day", 7 * weeks_ahead))
        .join(daily_sales, ["country", "day"], "left")
        .join(baseline_df, ["country", "like_day"], "left")
        .withColumn("actual_sales", zeroifnull("sales"))
    )
    error_metrics = alias_columns(
        model_error=total(expr("abs(forecast - actual_sales)")),
        zero_error=total(expr("double(actual_sales)")),
        last_week_error=total(expr("double(abs(nvl(repeated, 0) - actual_sales))")),
    )
    predictions = holdout_df.select("country", "day", "actual_sales", "forecast")
    return Backtest(
        predictions, holdout_df.agg(*error_metrics).first().asDict()
    ).report(output_dir, "forecast")
