"""Order value percentiles and confidence intervals."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    first,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillbook.functions.columns import alias_columns
from tillbook.functions.dates import to_month_start
from tillbook.functions.measures import safe_divide
from tillbook.operators.cleaning import drop_nulls
from tillbook.operators.profiling import QUARTILES
from tillbook.operators.quantiles import compute_percentiles
from tillbook.sources.scratch import materialize

# Number of hash buckets for each month's orders, and number of bootstrap resamples of the buckets.
LOTS, DRAWS = 256, 400
# Poisson(1) CDF: the probability that a bucket appears at most 0, 1, 2, ... times in a resample.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(10)))


def _aggregate_orders(lines: DataFrame) -> DataFrame:
    """Return each invoice's total ``sales`` and the ``month`` of its earliest line."""
    return (
        drop_nulls(lines, "invoice_no", "invoice_date")
        .groupBy("invoice_no")
        .agg(
            to_month_start(F.min("invoice_date")).alias("month"),
            F.sum("sales").alias("sales"),
        )
    )


def compute_value_percentiles(lines: DataFrame) -> DataFrame:
    """Compute exact order value percentiles per month. An order belongs to its earliest month."""
    orders = materialize(_aggregate_orders(lines).drop("invoice_no"))
    monthly_stats = orders.groupBy("month").agg(
        count("*").alias("orders"),
        safe_divide(F.sum("sales"), count("*")).alias("mean"),
        F.max("sales").alias("maximum"),
    )
    percentiles = compute_percentiles(orders, ["sales"], (*QUARTILES, 99), ["month"])
    return monthly_stats.join(percentiles, "month").select(
        "month", "orders", "mean", "p25", "p50", "p75", "p99", "maximum"
    )


def bootstrap_confidence_intervals(
    lines: DataFrame, confidence: float = 0.95, seed: int = 42
) -> DataFrame:
    """Compute each month's mean order value with a bootstrap interval from ``low`` to ``high``.

    Order values are heavily skewed, so this uses a studentised bootstrap (Efron and Tibshirani, "An
    Introduction to the Bootstrap", 1993). All orders are used, but they are pre-aggregated into
    buckets, so resampling cost does not grow with the data. Bucketing and resampling are hash-based.
    The interval is null when order values have no variance, and imprecise for small samples.
    """
    bucket = pmod(xxhash64(lit(seed), "invoice_no"), lit(LOTS)).alias("lot")
    buckets = _aggregate_orders(lines).groupBy("month", bucket)
    buckets = buckets.agg(count("*").alias("n"), expr("double(sum(sales)) AS sales"))

    # Draw 0 gives every bucket a weight of 1, so it represents the original sample.
    poisson_weight = " + ".join(
        f"int(chance >= {threshold!r}D)" for threshold in _POISSON_CDF
    )
    terms = dict(
        orders="n", amount="sales", ss="sales * sales", sn="sales * n", nn="pow(n, 2)"
    )
    resamples = (
        buckets.withColumn("draw", explode(sequence(lit(0), lit(DRAWS))))
        .withColumn(
            "chance", xxhash64(lit(seed), "month", "lot", "draw") / 2.0**64 + 0.5
        )
        .withColumn("times", expr(f"IF(draw = 0, 1, {poisson_weight})"))
        .groupBy("month", "draw")
        .agg(*[expr(f"sum(times * {term}) AS {name}") for name, term in terms.items()])
        .withColumn("mean", safe_divide("amount", "orders"))
        .withColumn("squares", expr("ss - 2 * mean * sn + mean * mean * nn"))
        .withColumn(
            "error", expr("IF(squares > 1e-9 * ss, sqrt(squares) / orders, NULL)")
        )
    )
    month_window = Window.partitionBy("month").orderBy("draw")
    observed_stats = first(struct("orders", "mean", "error")).over(month_window)

    def compute_bound(quantile: float) -> Column:
        margin = f"own.error * percentile((mean - own.mean) / error, {quantile!r}D)"
        return expr(f"own.mean - {margin}")

    return (
        resamples.withColumn("own", observed_stats)
        .filter("draw > 0")
        .groupBy("month", "own")
        .agg(
            *alias_columns(
                low=compute_bound((1 + confidence) / 2),
                high=compute_bound((1 - confidence) / 2),
            )
        )
        .selectExpr(
            "month", "own.orders", "own.mean AS average_order_value", "low", "high"
        )
    )
