"""Approximate reports that trade a documented error for fewer passes and smaller shuffles."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    kll_sketch_agg_bigint,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_bigint,
    kll_sketch_get_quantile_double,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillbook import rules
from tillbook.functions.columns import alias_columns
from tillbook.functions.dates import to_month_start
from tillbook.functions.labels import segment_label
from tillbook.operators import rfm
from tillbook.operators.cleaning import drop_nulls
from tillbook.operators.joins import collect_literals
from tillbook.schema import quoted
from tillbook.sources.scratch import materialize

# Quantile sketches have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000
# A KLL sketch of this size has similar accuracy and is much faster to build.
KLL_SIZE = 4 * RANK_ACCURACY
# HyperLogLog sketches have 2**14 registers, for a standard error of 0.8 percent.
HLL_BITS = 14
# Cap the number of partial sketches, because a single task merges them all.
MAX_PARTIAL_SKETCHES = 16_384


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of the non-null values in ``column``.

    Values are hashed first to support any type, as well as empty strings, which the sketch skips.
    """
    name = quoted(column)
    return hll_sketch_agg(when(isnotnull(name), xxhash64(name)), HLL_BITS)


def with_approx_scores(customers: DataFrame) -> DataFrame:
    """Add the RFM scores and ``is_top_20`` to materialized measures, using approximate cut points.

    The rank error of a cut point is well under one percent, and all customers are scored against
    the same cut points.
    """
    percentiles = rfm.score_percentiles()
    quantiles = [p / 100 for p in percentiles]
    measure_cols = {name: col(name).cast("double") for name in rfm.MEASURES}
    cut_points = collect_literals(
        customers.agg(
            *[
                percentile_approx(v, quantiles, RANK_ACCURACY).alias(n)
                for n, v in measure_cols.items()
            ]
        )
    )
    tie_break_ids = [
        _approx_tie_break_id(q, cut_points["frequency"][i])
        for i, q in enumerate(quantiles)
    ]
    cut_points |= collect_literals(
        customers.agg(array(*tie_break_ids).alias("customer_id"))
    )

    def count_cut_points_below(*names: str) -> Column:
        sort_key = struct(
            *[measure_cols.get(name, col(name)).alias(name) for name in names]
        )
        return sum(
            (
                sort_key > struct(*[cut_points[name][i].alias(name) for name in names])
            ).cast("int")
            for i in range(len(quantiles))
        )

    threshold = cut_points["monetary"][percentiles.index(rules.HIGH_VALUE_PERCENTILE)]
    return customers.withColumns(
        {
            "r_score": when(
                isnotnull("recency"),
                rules.SCORE_BINS - count_cut_points_below("recency"),
            ),
            "f_score": 1 + count_cut_points_below("frequency", "customer_id"),
            "m_score": 1 + count_cut_points_below("monetary"),
            "is_top_20": segment_label(measure_cols["monetary"] >= threshold),
        }
    )


def _approx_tie_break_id(quantile: float, frequency: Column) -> Column:
    """Return an aggregate estimating the id, among customers tied on ``frequency``, that falls at
    ``quantile`` of all customers. A bigint KLL sketch is used because large ids would lose
    precision as doubles."""
    is_tied = col("frequency") == frequency
    below_count = count_if(col("frequency") < frequency)
    tied_count = count_if(is_tied)
    sketch = kll_sketch_agg_bigint(when(is_tied, col("customer_id")), KLL_SIZE)
    num_steps = 500
    quantile_grid = expr(
        f"array({', '.join(f'{step / num_steps}D' for step in range(num_steps + 1))})"
    )
    step = F.round(
        try_divide(count("*") * quantile - below_count, tied_count) * num_steps
    )
    step = greatest(least(step, lit(num_steps)), lit(0)).cast("int")
    return when(
        tied_count > 0, get(kll_sketch_get_quantile_bigint(sketch, quantile_grid), step)
    )


def build_market_summaries(lines: DataFrame) -> DataFrame:
    """Aggregate exact sales and order and customer sketches (a few KB each) by month and country."""
    return (
        drop_nulls(lines, "invoice_date", "country")
        .groupBy(to_month_start("invoice_date").alias("month"), "country")
        .agg(
            F.sum("sales").alias("sales"),
            _distinct_sketch("invoice_no").alias("orders"),
            _distinct_sketch("customer_id").alias("customers"),
        )
    )


def roll_up_summaries(summaries_df: DataFrame) -> DataFrame:
    """Roll up sales and estimated orders and customers by month, country, both and overall."""
    counts = [
        hll_sketch_estimate(hll_union_agg(n)).alias(n) for n in ("orders", "customers")
    ]
    return summaries_df.cube("month", "country").agg(
        F.sum("sales").alias("sales"), *counts
    )


def approx_profile(
    df: DataFrame, quartile_cols: Sequence[str] = ("quantity", "unit_price")
) -> DataFrame:
    """Profile every column in one scan.

    Returns null counts, approximate distinct counts and, for ``quartile_cols``, approximate
    quartiles.
    """

    def build_column_stats(column: str) -> Column:
        quartiles = lit(None).cast("array<double>")
        if column in quartile_cols:
            numeric_col = col(quoted(column)).cast("double")
            sketch = kll_sketch_agg_double(numeric_col, KLL_SIZE)
            estimates = kll_sketch_get_quantile_double(sketch, lit([0.25, 0.5, 0.75]))
            quartiles = when(count(numeric_col) > 0, estimates)
        return struct(
            *alias_columns(
                column_name=lit(column),
                missing_count=count_if(isnull(quoted(column))),
                distinct_count=hll_sketch_estimate(_distinct_sketch(column)),
                quartiles=quartiles,
            )
        )

    column_stats = array(*map(build_column_stats, df.columns)).alias("columns")
    profile_df = (
        df.coalesce(MAX_PARTIAL_SKETCHES).agg(column_stats).select(inline("columns"))
    )
    quartiles = {
        name: get("quartiles", i) for i, name in enumerate(("p25", "p50", "p75"))
    }
    return profile_df.withColumns(quartiles).drop("quartiles")


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every product with at least ``min_share`` of total units, and none below half that.

    Each task maintains a fixed-size weighted Misra-Gries summary (Agarwal et al., "Mergeable
    Summaries", 2012), so the long tail of rare products is never shuffled. Regardless of row
    order, ``units`` is underestimated by less than a quarter of ``min_share`` of total units.
    """
    num_counters = round(4 / min_share)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary_batches, total_units = [], 0.0
        for batch in batches:
            total_units += batch["units"].to_numpy().sum()
            grouped = pa.Table.from_batches([*summary_batches, batch]).group_by(
                "stock_code", use_threads=False
            )
            sums = grouped.aggregate([("units", "sum")]).sort_by(
                [("units_sum", "descending")]
            )
            units = sums["units_sum"].to_numpy()
            decrement = units[num_counters] if len(units) > num_counters else 0.0
            summary = [
                sums["stock_code"][:num_counters],
                units[:num_counters] - decrement,
            ]
            summary_batches = pa.table(summary, schema=batch.schema).to_batches()
        if summary_batches:
            yield from summary_batches
            # Emit the task's total units in a sentinel row with a null stock code.
            yield pa.record_batch(
                [[None], [total_units]], schema=summary_batches[0].schema
            )

    units_df = drop_nulls(lines, "stock_code").selectExpr(
        "stock_code", "double(quantity) AS units"
    )
    summaries_df = units_df.mapInArrow(
        summarise_partition, "stock_code string, units double"
    )
    estimates_df = materialize(
        summaries_df.groupBy("stock_code").agg(F.sum("units").alias("units"))
    )
    total_units = estimates_df.filter("stock_code IS NULL").select("units").scalar()
    heavy_hitters_df = drop_nulls(estimates_df, "stock_code").filter(
        col("units") >= total_units * (0.75 * min_share)
    )
    return heavy_hitters_df.select("stock_code", col("units").cast("long"))
