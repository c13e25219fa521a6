"""Sales measures for the dashboard. They accept labelled lines, so callers can filter by label."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lag, month

from tillbook.functions.dates import to_day, to_month_start, to_quarter_start
from tillbook.functions.measures import (
    trend_direction,
    growth_pct,
    percent,
    safe_divide,
    total,
)
from tillbook.operators.cleaning import drop_nulls
from tillbook.operators.periods import fill_gaps, time_series_window

# Offset to the same weekday in the previous year.
DAYS_IN_52_WEEKS = 364


def compute_sales_kpis(lines: DataFrame, *by: Column | str) -> DataFrame:
    """Compute ``sales``, distinct ``orders`` and ``average_order_value``, overall or per group.

    Orders are counted from the invoice lines, because summing customer frequencies would
    double-count invoices that span multiple customers.
    """
    totals = lines.groupBy(*by).agg(
        total("sales").alias("sales"), count_distinct("invoice_no").alias("orders")
    )
    return with_order_value(totals)


def with_order_value(totals: DataFrame) -> DataFrame:
    """Add ``average_order_value`` as ``sales`` / ``orders``, or null when there are no orders."""
    return totals.withColumn("average_order_value", safe_divide("sales", "orders"))


def aggregate_sales(lines: DataFrame, *by: Column | str) -> DataFrame:
    """Sum ``sales`` per group."""
    return lines.groupBy(*by).agg(F.sum("sales").alias("sales"))


def aggregate_monthly_sales(lines: DataFrame, *by: str) -> DataFrame:
    """Sum ``sales`` per group and calendar ``month``, omitting months with no invoice lines."""
    return aggregate_sales(
        drop_nulls(lines, "invoice_date"),
        *by,
        to_month_start("invoice_date").alias("month")
    )


def aggregate_daily_sales(lines: DataFrame, *by: str) -> DataFrame:
    """Sum ``sales`` per group and calendar ``day``, omitting days with no invoice lines."""
    return aggregate_sales(
        drop_nulls(lines, "invoice_date"), *by, to_day("invoice_date").alias("day")
    )


def with_monthly_growth(monthly_df: DataFrame) -> DataFrame:
    """Fill the missing months of a time series and add ``growth_pct`` and ``direction``."""
    previous_sales = lag("sales").over(time_series_window("month"))
    return fill_gaps(monthly_df, "month").withColumns(
        {
            "growth_pct": growth_pct("sales", previous_sales),
            "direction": trend_direction("sales", previous_sales),
        }
    )


def compute_monthly_growth(lines: DataFrame) -> DataFrame:
    """Compute monthly sales, orders and average order value, with month-over-month growth."""
    monthly_df = compute_sales_kpis(
        drop_nulls(lines, "invoice_date"), to_month_start("invoice_date").alias("month")
    )
    growth_df = with_order_value(
        with_monthly_growth(monthly_df.drop("average_order_value"))
    )
    return growth_df.select(*monthly_df.columns, "growth_pct", "direction")


def quarterly_sales(lines: DataFrame) -> DataFrame:
    """Sum sales per quarter, with the share of annual sales and year-over-year growth."""
    quarterly_df = aggregate_sales(
        drop_nulls(lines, "invoice_date"),
        to_quarter_start("invoice_date").alias("quarter"),
    )
    year = F.year("quarter")
    prior_year_window = (
        Window.partitionBy(month("quarter")).orderBy(year).rangeBetween(-1, -1)
    )
    return quarterly_df.withColumns(
        {
            "year_share_pct": percent(
                "sales", F.sum("sales").over(Window.partitionBy(year))
            ),
            "yearly_growth_pct": growth_pct(
                "sales", F.sum("sales").over(prior_year_window)
            ),
        }
    )


def compute_daily_trend(lines: DataFrame) -> DataFrame:
    """Compute daily sales with a 7-day moving average, month-to-date and prior-year sales."""
    week_window = time_series_window("day").rowsBetween(-6, 0)
    month_window = Window.partitionBy(to_month_start("day")).orderBy("day")
    return fill_gaps(aggregate_daily_sales(lines), "day").withColumns(
        {
            "average_7d": safe_divide(
                F.sum("sales").over(week_window), count("*").over(week_window)
            ),
            "month_to_date": F.sum("sales").over(month_window),
            "sales_year_ago": lag("sales", DAYS_IN_52_WEEKS).over(
                time_series_window("day")
            ),
        }
    )
