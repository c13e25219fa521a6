"""Skew-resistant ranking, running totals and top-k selection.

A standard window sorts each group in a single task. This module first range-partitions the rows
into evenly sized partitions, however skewed the groups are. The window runs within each partition
and is seeded with an aggregate of the preceding ones. Group keys must not be null, and sort keys
must be unique within a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    last,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from tillbook.sources.scratch import materialize


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_range``.

    Partition boundaries are sampled, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total and a group total for each entry of ``sums``.

    ``<name>`` is the sum up to and including the row; ``<name>_total`` is the sum over its group.
    """
    partitioned = _partition_by_range(df, [*by, *order_by])
    keys = [*by, "_range"]

    # These two windows process only one row per range partition.
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = partitioned.groupBy(*keys).agg(
        *[F.sum(v).alias(name) for name, v in sums.items()]
    )
    offsets = partition_totals.select(
        *keys,
        *[
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}_start")
            for name in sums
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sums],
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(v).over(running_window) + col(f"_{name}_start")
        for name, v in sums.items()
    }
    temp_columns = ["_range", *[f"_{name}_start" for name in sums]]
    return (
        partitioned.join(offsets, keys).withColumns(running_totals).drop(*temp_columns)
    )


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add the 1-based rank within each group as ``<name>`` and the group size as ``<name>_total``."""
    return with_running_totals(df, order_by, {name: lit(1)}, by)


def forward_fill(
    df: DataFrame, order_by: str, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fill each null in ``columns`` with the last preceding non-null value in its group, if any."""
    partitioned = _partition_by_range(df, [*by, order_by])
    keys = [*by, "_range"]

    # This window processes only one row per range partition.
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_values = partitioned.groupBy(*keys).agg(
        *[
            max_by(name, when(isnotnull(name), col(order_by))).alias(name)
            for name in columns
        ]
    )
    seed_values = last_values.select(
        *keys,
        *[
            last(name, True).over(preceding_window).alias(f"_{name}_start")
            for name in columns
        ],
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_columns = {
        n: coalesce(last(n, True).over(running_window), f"_{n}_start") for n in columns
    }
    return (
        partitioned.join(seed_values, keys)
        .withColumns(filled_columns)
        .select(*df.columns)
    )


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank as ``name``.

    With or without grouping, Spark keeps only the top ``k`` per task and group before the shuffle.
    """
    candidates = df if by else df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn(name, rank).filter(f"{name} <= {k:d}")


def first_per_group(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, 1, order_by, by, name="_place").drop("_place")
