"""Month-end snapshots of the customer table and projections of its label distribution."""

from collections.abc import Collection
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tillbook import rules
from tillbook.functions import labels
from tillbook.functions.dates import to_month_start, calendar_months_between
from tillbook.operators import rfm
from tillbook.operators.cleaning import drop_nulls
from tillbook.operators.joins import collect_literal, with_summary
from tillbook.operators.periods import time_series_window
from tillbook.operators.quantiles import compute_order_statistics
from tillbook.sources.scratch import materialize

LABEL_PAIRS = tuple(
    product((rules.HIGH_VALUE, rules.STANDARD), (rules.ACTIVE, rules.CHURNED))
)


def _by_month(lines: DataFrame) -> DataFrame:
    return drop_nulls(lines, "invoice_date").withColumn(
        "month", to_month_start("invoice_date")
    )


def _build_month_end_totals(
    activity_df: DataFrame, sum_cols: Collection[str]
) -> DataFrame:
    """Compute running totals for every month from materialized monthly customer activity.

    A customer's totals are forward-filled across months without purchases.
    ``before`` holds the previous month's totals, and is null in the customer's first month.
    """
    customer_window = time_series_window("month", ["customer_id"])
    valid_until = add_months(lead("month").over(customer_window), -1)
    totals = activity_df.withColumns(
        {
            **{name: F.sum(name).over(customer_window) for name in sum_cols},
            "until": coalesce(
                valid_until, collect_literal(activity_df, F.max("month"))
            ),
        }
    )
    current_totals = struct("last_purchase", *sum_cols)
    return (
        totals.withColumn("before", lag(current_totals).over(customer_window))
        .withColumn(
            "age", explode(sequence(lit(0), calendar_months_between("month", "until")))
        )
        .withColumn("month", add_months("month", "age"))
        .withColumn(
            "before", when(col("age") > 0, current_totals).otherwise(col("before"))
        )
        .drop("until", "age")
    )


def compute_monthly_scores(
    lines: DataFrame, skip_months: Collection[str] = ()
) -> DataFrame:
    """Score customers as of the end of every month that has invoice lines, in a single scan.

    ``skip_months`` lists the months to exclude, as ISO date strings of their first day.
    """
    is_first_occurrence = (
        row_number().over(time_series_window("month", ["customer_id", "invoice_no"]))
        == 1
    )
    activity_df = materialize(
        rfm.aggregate_customer_spend(_by_month(lines), ["invoice_no", "month"])
        .withColumn("new_order", is_first_occurrence & isnotnull("invoice_no"))
        .groupBy("customer_id", "month")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            count_if("new_order").alias("frequency"),
            F.sum("monetary").alias("monetary"),
        )
    )
    is_skipped = col("month").cast("string").isin(*skip_months)
    months_to_score = collect_literal(
        activity_df.filter(~is_skipped), collect_set("month")
    )
    totals = _build_month_end_totals(activity_df, ["frequency", "monetary"]).drop(
        "before"
    )
    totals = materialize(totals.filter(array_contains(months_to_score, col("month"))))
    scored_df = rfm.with_scores(rfm.with_recency(totals, ["month"]), ["month"])
    return rfm.with_status(scored_df).select("month", *rfm.SCORED_COLUMNS)


def count_label_transitions(lines: DataFrame) -> DataFrame:
    """Return the ``count`` of month-to-month label transitions from ``origin`` to ``target``.

    Months without sales are included. New customers have a null origin, and ``is_last`` flags
    transitions into the final month. Origin and target are labelled on the same row, so those rows
    are not shuffled.
    """
    activity_df = materialize(rfm.aggregate_customer_spend(_by_month(lines), ["month"]))
    totals = materialize(_build_month_end_totals(activity_df, ["monetary"]))
    month_window = time_series_window("month")
    latest_purchase = F.max("last_purchase")
    thresholds_df = (
        compute_order_statistics(
            totals, ["monetary"], [rules.HIGH_VALUE_PERCENTILE], ["month"]
        )
        .join(
            activity_df.groupBy("month").agg(latest_purchase.alias("last_purchase")),
            "month",
            "left",
        )
        .select(
            "month",
            struct("high", latest_purchase.over(month_window).alias("latest")).alias(
                "limits"
            ),
        )
        .withColumn("limits_before", lag("limits").over(month_window))
        .withColumn("is_last", lead("month").over(month_window).isNull())
    )

    def build_label_pair(customer_totals: Column, thresholds: Column) -> Column:
        recency = labels.recency(customer_totals["last_purchase"], thresholds["latest"])
        value_label = labels.segment_label(
            customer_totals["monetary"] >= thresholds["high"]
        )
        return struct(
            value_label, labels.churn_status_label(labels.has_churned(recency))
        )

    origin = when(
        isnotnull("before"), build_label_pair(col("before"), col("limits_before"))
    )
    target = build_label_pair(struct("last_purchase", "monetary"), col("limits"))
    joined_df = with_summary(totals, thresholds_df, ["month"])
    return joined_df.groupBy(
        origin.alias("origin"), target.alias("target"), "is_last"
    ).count()


def project_label_mix(lines: DataFrame, months_ahead: int = 12) -> DataFrame:
    """Project the expected customers per label pair in future months using a Markov chain.

    Transitions are aggregated in Spark, so at most 40 rows are collected to the driver.
    """
    counts = np.zeros((4, 4))
    current_mix = np.zeros(4)
    for origin, target, is_last, customer_count in count_label_transitions(
        lines
    ).collect():
        if origin:
            counts[
                LABEL_PAIRS.index(origin), LABEL_PAIRS.index(target)
            ] += customer_count
        if is_last:
            current_mix[LABEL_PAIRS.index(target)] += customer_count
    counts += np.diag(counts.sum(axis=1) == 0)
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)

    projection = [
        {
            "months_ahead": step,
            "is_top_20": label,
            "status": status,
            "customers": float(customer_count),
        }
        for step in range(months_ahead + 1)
        for (label, status), customer_count in zip(
            LABEL_PAIRS, current_mix @ np.linalg.matrix_power(transition_matrix, step)
        )
    ]
    return lines.sparkSession.createDataFrame(
        pa.Table.from_pylist(projection),
        "months_ahead int, is_top_20 string, status string, customers double",
    )
