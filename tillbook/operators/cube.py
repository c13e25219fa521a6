"""Exact aggregates for every combination of the dashboard's filters.

A plain ``cube`` with two distinct counts would shuffle each line 48 times. Instead, each count is
pre-aggregated so that only its non-additive part needs a distinct count.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    grouping,
    lit,
    nullif,
    when,
)

from tillbook.functions.dates import to_month_start
from tillbook.operators import rfm
from tillbook.operators.sales import aggregate_sales, with_order_value
from tillbook.sources.scratch import materialize

LINE_FILTERS = ("month", "country")
FILTERS = (*LINE_FILTERS, *rfm.LABELS)


def build_filter_cube(lines: DataFrame) -> DataFrame:
    """Aggregate sales, orders, customers and order value for every subset of the four filters.

    ``grouped_by`` names the grouping set, which distinguishes an unused filter from a null value.
    """
    orders = materialize(
        lines.groupBy(
            "customer_id",
            "invoice_no",
            to_month_start("invoice_date").alias("month"),
            "country",
        ).agg(
            F.sum("sales").alias("sales"), F.max("invoice_date").alias("invoice_date")
        )
    )
    labelled_orders = rfm.label_lines(orders, rfm.build_labelled_customers(orders))
    cells = (
        _aggregate_sales_and_orders(labelled_orders)
        .unionByName(_count_customers(labelled_orders), allowMissingColumns=True)
        .groupBy(expr("nvl(nullif(grouped_by, ''), 'total') AS grouped_by"), *FILTERS)
        .agg(*[F.max(name).alias(name) for name in ("sales", "orders", "customers")])
    )
    return with_order_value(cells)


def _active_filter_names(filters: tuple[str, ...]) -> list[Column]:
    return [when(grouping(name) == 0, name) for name in filters]


def _build_grouping_sets(
    optional: tuple[str, ...], required: tuple[str, ...]
) -> list[list[str]]:
    sizes = range(len(optional) + 1)
    return [
        [*subset, *required]
        for size in sizes
        for subset in combinations(optional, size)
    ]


def _aggregate_sales_and_orders(labelled_orders: DataFrame) -> DataFrame:
    """Cube sales and order counts, deduplicating only the few invoices that span multiple cells."""
    # Each window partition has at most one row per cell.
    spans_cells = count("*").over(Window.partitionBy("invoice_no")) > 1
    return (
        aggregate_sales(labelled_orders, "invoice_no", *FILTERS)
        .withColumn("shared", when(spans_cells, col("invoice_no")))
        .groupBy(*FILTERS, "shared")
        .agg(
            F.sum("sales").alias("sales"),
            count_if(expr("invoice_no IS NOT NULL AND shared IS NULL")).alias("own"),
        )
        .cube(*FILTERS)
        .agg(
            concat_ws(",", *_active_filter_names(FILTERS)).alias("grouped_by"),
            F.sum("sales").alias("sales"),
            (F.sum("own") + count_distinct("shared")).alias("orders"),
        )
    )


def _count_customers(labelled_orders: DataFrame) -> DataFrame:
    """Count distinct customers per cell.

    Each customer has exactly one pair of labels, so the counts are additive across labels.
    """
    line_keys = (*LINE_FILTERS, "line_filters")
    per_label_pair = (
        labelled_orders.select("customer_id", *FILTERS)
        .groupingSets(_build_grouping_sets(LINE_FILTERS, rfm.LABELS), *FILTERS)
        .agg(
            nullif(concat_ws(",", *_active_filter_names(LINE_FILTERS)), lit("")).alias(
                line_keys[-1]
            ),
            count_distinct("customer_id").alias("customers"),
        )
    )
    return (
        per_label_pair.groupingSets(
            _build_grouping_sets(rfm.LABELS, line_keys), *line_keys, *rfm.LABELS
        )
        .agg(
            concat_ws(",", "line_filters", *_active_filter_names(rfm.LABELS)).alias(
                "grouped_by"
            ),
            F.sum("customers").alias("customers"),
        )
        .drop("line_filters")
    )
