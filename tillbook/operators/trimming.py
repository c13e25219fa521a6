"""Mean order values after iteratively removing IQR outliers until none remain.

Each country's orders are first aggregated to distinct values with counts. In sorted order, the
remaining values always form a contiguous range, so trimming only narrows two bounds. The values
stay distributed and are sorted once; each iteration takes two passes over them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, min_by

from tillbook.functions.measures import safe_divide
from tillbook.operators.cleaning import drop_nulls
from tillbook.operators.joins import lookup_join
from tillbook.operators.profiling import compute_quartile_fences, within_fences
from tillbook.operators.quantiles import select_percentile_bounds
from tillbook.operators.ranking import with_running_totals
from tillbook.operators.sales import aggregate_sales
from tillbook.sources.scratch import loop_scope, materialize


def compute_trimmed_order_value(lines: DataFrame) -> DataFrame:
    """Return each country's order count and mean value before and after trimming, with the
    iteration count in ``rounds``."""
    orders = aggregate_sales(
        drop_nulls(lines, "invoice_no", "country"), "country", "invoice_no"
    )
    histogram = materialize(
        orders.groupBy("country", col("sales").alias("value")).count()
    )
    cumulative_counts = with_running_totals(
        histogram, ["value"], {"through": "count"}, ["country"]
    )
    cumulative_counts = materialize(cumulative_counts.drop("through_total"))

    with loop_scope(lines.sparkSession) as next_iteration:
        ranges, iteration = (
            materialize(
                _summarise_value_ranges(cumulative_counts).withColumn("rounds", lit(0))
            ),
            0,
        )
        while not (
            active_ranges := ranges.filter(col("rounds") == iteration)
        ).isEmpty():
            next_iteration()
            iteration += 1
            trimmed_ranges = _remove_outliers(
                cumulative_counts, active_ranges
            ).withColumn("rounds", lit(iteration))
            ranges = materialize(ranges.unionByName(trimmed_ranges))

    mean = safe_divide("sales", "orders")
    return ranges.groupBy("country").agg(
        F.max("orders").alias("orders"),
        min_by(mean, "rounds").alias("mean_value"),
        F.min("orders").alias("kept_orders"),
        max_by(mean, "rounds").alias("trimmed_value"),
        F.max("rounds").alias("rounds"),
    )


def _summarise_value_ranges(values: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count and sum each country's remaining orders; ``skipped`` counts those below the range."""
    return values.groupBy("country", *extra_group_cols).agg(
        F.min(expr("through - count")).alias("skipped"),
        F.sum("count").alias("orders"),
        F.sum(expr("value * count")).alias("sales"),
    )


def _remove_outliers(cumulative_counts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Run one trimming iteration and return only the ranges that had outliers removed."""
    bounds = ranges.selectExpr("country", "skipped AS start", "orders AS length")
    in_range = "through > start AND through <= start + length"
    rebased_counts = (
        lookup_join(cumulative_counts, bounds, ["country"])
        .filter(in_range)
        .withColumns(
            {"through": expr("through - start"), "through_total": col("length")}
        )
    )
    fences = compute_quartile_fences(
        select_percentile_bounds(rebased_counts, (25, 75), bounds.columns),
        bounds.columns,
    )
    range_values = lookup_join(
        cumulative_counts, materialize(fences), ["country"]
    ).filter(in_range)
    return (
        _summarise_value_ranges(range_values.filter(within_fences()), "length")
        .filter("orders < length")
        .drop("length")
    )
