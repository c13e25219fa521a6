"""Exact, linearly interpolated percentiles that scale to large inputs.

Spark's ``percentile`` collects all of a group's values in one task, and ``percentile_approx`` is
not exact. This module uses two passes instead. The first builds a fine-grained log-scale histogram
to find the bucket containing each percentile. The second sorts the distinct values of only those
buckets. Both passes cover all measures at once and partially aggregate before the shuffle.

The input is scanned twice, so pass a materialized table or a cheap view of one. Group keys must not
be null.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tillbook.operators.joins import lookup_join, with_summary
from tillbook.operators.ranking import with_running_totals
from tillbook.sources.scratch import materialize, get_size_in_bytes

# Each bucket has a relative width of about 1 / RESOLUTION. All bigints fit in 23,000 buckets.
RESOLUTION = 256
# Larger inputs use a range-partitioned sort, since one selected bucket could contain every row.
MAX_SORTED_BYTES = 64 * 2**20


def _log_bucket(value_sql: str) -> str:
    return f"floor(signum({value_sql}) * log1p(abs({value_sql})) * {RESOLUTION})"


@dataclass(frozen=True)
class Measure:
    """A numeric column to compute percentiles for. Pass just the name if no options are needed.

    ``tie_break`` names a bigint column that orders equal values of an integer measure.
    ``origin`` is the zero point of the bucket scale. It only affects performance, and helps with
    values that are clustered far from zero, such as timestamps.
    """

    name: str
    tie_break: str | None = None
    origin: float = 0.0

    @classmethod
    def of(cls, measure: "Measure | str") -> "Measure":
        """Convert a column name to a ``Measure``, returning an existing instance unchanged."""
        return measure if isinstance(measure, cls) else cls(measure)

    @property
    def bucket(self) -> str:
        """SQL for a bucket index that is non-decreasing in the value; null for null and NaN."""
        bucket = _log_bucket(f"nanvl(double({self.name}), NULL) - {self.origin!r}D")
        if self.tie_break is None:
            return bucket
        # Each small integer has its own bucket, which can be subdivided by the tie-breaker.
        has_own_bucket = f"abs({self.name} - {self.origin!r}D) < {RESOLUTION // 2}"
        sub_bucket = _log_bucket(f"double({self.tie_break})")
        return f"{bucket} * {100 * RESOLUTION} + IF({has_own_bucket}, {sub_bucket}, 0)"


def compute_order_statistics(
    rows: DataFrame,
    measures: Sequence[Measure | str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    counts: str = "1",
) -> DataFrame:
    """Compute order statistics per group, ``measure`` and ``percentile`` (an integer, 0 to 100).

    ``low`` and ``high`` are the sorted values just below and above the percentile's position, and
    are equal when it falls on a value. ``edge`` is the double interpolated ``weight`` percent of
    the way between them. ``tie`` is the tie-breaker value of the ``low`` row.

    Nulls and NaN are skipped; a measure with no values produces no rows. All measures are compared
    in their common type. For histogram input, ``counts`` names the frequency column.
    """
    if not all(percentile in range(101) for percentile in percentiles):
        raise ValueError(
            f"percentiles must be whole numbers from 0 to 100, not {percentiles}"
        )
    measures = [Measure.of(measure) for measure in measures]
    keys = [*by, "measure"]
    stack_args = ", ".join(f"'{m.name}', {m.bucket}" for m in measures)
    bucketed = rows.selectExpr(
        "*", f"stack({len(measures)}, {stack_args}) AS (measure, bucket)"
    )
    count = expr(f"sum({counts}) AS count")
    is_small = get_size_in_bytes(rows) <= MAX_SORTED_BYTES

    def coalesce_if_small(counts_df: DataFrame) -> DataFrame:
        """Coalesce the counts of a small, ungrouped input to one partition to avoid more shuffles."""
        return counts_df.coalesce(1) if is_small and not by else counts_df

    histogram = (
        bucketed.filter("bucket IS NOT NULL").groupBy(*keys, "bucket").agg(count)
    )
    selected_buckets = _find_percentile_buckets(
        coalesce_if_small(histogram), percentiles, keys
    )
    if by:
        candidates = lookup_join(
            bucketed, materialize(selected_buckets), [*keys, "bucket"]
        )
    else:
        # Safe to broadcast: without groups there are at most two rows per measure and percentile.
        candidates = bucketed.join(broadcast(selected_buckets), [*keys, "bucket"])

    value_cases = " ".join(f"WHEN '{m.name}' THEN {m.name}" for m in measures)
    tie_cases = " ".join(
        f"WHEN '{m.name}' THEN {m.tie_break or '0L'}" for m in measures
    )
    sort_keys = expr(f"CASE measure {value_cases} END AS value"), expr(
        f"CASE measure {tie_cases} END AS tie"
    )
    value_counts = candidates.groupBy(
        *keys, "passed_over", "through_total", *sort_keys
    ).agg(count)
    if is_small:
        value_window = Window.partitionBy(*keys).orderBy("value", "tie")
        running_counts = coalesce_if_small(value_counts).withColumn(
            "so_far", F.sum("count").over(value_window)
        )
    else:
        running_counts = with_running_totals(
            value_counts, ["value", "tie"], {"so_far": "count"}, keys
        )
    ranked = running_counts.withColumn("through", expr("passed_over + so_far"))
    return select_percentile_bounds(
        ranked, percentiles, keys, expr("min_by(tie, through) AS tie")
    )


def _contains_percentile_bound(percentile: int | str) -> str:
    """Return SQL testing if the ``count`` rows ending at rank ``through`` hold a percentile bound."""
    position_x100 = f"(through_total - 1) * {percentile}"
    return f"({position_x100} > 100 * (through - count - 1) AND {position_x100} < 100 * through)"


def _find_percentile_buckets(
    histogram: DataFrame, percentiles: Sequence[int], keys: Sequence[str]
) -> DataFrame:
    """Return the buckets that contain a percentile's lower or upper bound.

    ``passed_over`` is the number of values in lower buckets that were not selected.
    """
    # These windows process only one row per bucket.
    group_window = Window.partitionBy(*keys)
    running_count = F.sum("count").over(group_window.orderBy("bucket"))
    return (
        histogram.withColumns(
            {
                "through": running_count,
                "through_total": F.sum("count").over(group_window),
            }
        )
        .filter(" OR ".join(map(_contains_percentile_bound, percentiles)))
        .withColumn("passed_over", col("through") - running_count)
        .select(*keys, "bucket", "passed_over", "through_total")
    )


def select_percentile_bounds(
    ranked: DataFrame, percentiles: Sequence[int], keys: Sequence[str], *extras: Column
) -> DataFrame:
    """Select each percentile's bounds from value counts with a cumulative count in ``through``."""
    # The decimal factor keeps interpolation exact for integer and monetary values.
    interpolated = "IF(low = high, double(low), double(low * (1 - 0.01 * weight) + high * (0.01 * weight)))"
    return (
        ranked.selectExpr(
            "*", f"explode(array({', '.join(map(str, percentiles))})) AS percentile"
        )
        .filter(_contains_percentile_bound("percentile"))
        .groupBy(*keys, "percentile")
        .agg(
            expr("min(value) AS low"),
            expr("max(value) AS high"),
            expr("int(max(through_total - 1) * percentile % 100) AS weight"),
            *extras,
        )
        .selectExpr("*", f"{interpolated} AS edge")
    )


def compute_percentiles(
    rows: DataFrame,
    measures: Sequence[Measure | str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``measure``, with the percentiles as columns such as ``p25``."""
    columns = [
        expr(f"max(IF(percentile = {p}, edge, NULL)) AS p{p}") for p in percentiles
    ]
    return (
        compute_order_statistics(rows, measures, percentiles, by)
        .groupBy(*by, "measure")
        .agg(*columns)
    )


def with_cut_points(
    rows: DataFrame,
    measures: Sequence[Measure | str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cut point columns used by :func:`exceeds_percentile` and :func:`reaches_percentile`.

    No value lies strictly between a percentile's lower and upper bounds, so comparing with them is
    equivalent to comparing with the interpolated percentile, and avoids floating-point error.
    """
    measures, dtypes = [Measure.of(measure) for measure in measures], dict(rows.dtypes)
    float_measures = [
        measure for measure in measures if dtypes[measure.name] in ("float", "double")
    ]
    if 0 < len(float_measures) < len(measures):
        exact_measures = [
            measure for measure in measures if measure not in float_measures
        ]
        return with_cut_points(
            with_cut_points(rows, float_measures, percentiles, by),
            exact_measures,
            percentiles,
            by,
        )

    cut_exprs = []
    for measure, percentile in product(measures, percentiles):
        field_types = {"low": dtypes[measure.name], "high": dtypes[measure.name]}
        if measure.tie_break:
            field_types["tie"] = "bigint"
        for field, dtype in field_types.items():
            value = f"cuts['{measure.name}_{percentile}'].{field}"
            cut_exprs.append(
                f"CAST({value} AS {dtype}) AS {_cut(measure, percentile, field)}"
            )
    # One entry per measure and percentile. A map compiles much faster than separate aggregates.
    cut_map = "map_from_entries(collect_list((measure || '_' || percentile, (low, high, tie))))"
    order_stats = compute_order_statistics(rows, measures, percentiles, by)
    summary = (
        order_stats.groupBy(*by)
        .agg(expr(f"{cut_map} AS cuts"))
        .selectExpr(*by, *cut_exprs)
    )
    return with_summary(rows, summary, by)


def drop_cut_points(rows: DataFrame) -> DataFrame:
    """Drop the columns added by :func:`with_cut_points`."""
    return rows.drop(*[name for name in rows.columns if name.startswith("_cut_")])


def _cut(measure: Measure, percentile: int, field: str) -> str:
    return f"_cut_{measure.name}_{percentile}_{field}"


def exceeds_percentile(measure: Measure | str, percentile: int) -> Column:
    """Check whether a row is strictly above the percentile, by value and then by tie-breaker."""
    measure = Measure.of(measure)
    low_col = _cut(measure, percentile, "low")
    tie_col = _cut(measure, percentile, "tie")
    tie_condition = f"{measure.tie_break} > {tie_col}" if measure.tie_break else "false"
    return expr(
        f"{measure.name} > {low_col} OR ({measure.name} = {low_col} AND {tie_condition})"
    )


def reaches_percentile(measure: str, percentile: int) -> Column:
    """Check whether a row's value is at or above the percentile."""
    return expr(f"{measure} >= {_cut(Measure(measure), percentile, 'high')}")


def percentiles_equal(measure: Measure | str, lower: int, upper: int) -> Column:
    """Check whether two percentiles of a measure are equal because a single value spans both.

    A tie-breaker makes every row distinct, so the percentiles are then equal only in a single-row
    group. That case is detected from the cut points at percentiles 0 and 100.
    """
    measure = Measure.of(measure)
    if measure.tie_break:
        return expr(f"{_cut(measure, 0, 'tie')} = {_cut(measure, 100, 'tie')}")
    return expr(f"{_cut(measure, lower, 'low')} = {_cut(measure, upper, 'high')}")
