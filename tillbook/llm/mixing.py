"""Mix data sources to target weights, with an exact token budget per source.

Each document gets a pseudorandom sort key from a hash of its id and size. Within a source, a
running total of sizes in key order identifies exactly where the budget is exhausted. If the budget
exceeds the source's size, the whole source is first repeated for one or more full epochs.

The keys are uniformly distributed, so their leading bits range-partition any source evenly without
sampling. Each range is sorted independently and offset by the total of the preceding ranges, so no
task holds more than a few ranges of a large source.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    split,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.documents import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    unique_column_name,
)
from tillbook.operators.joins import collect_literal
from tillbook.operators.ranking import with_running_totals, with_rank
from tillbook.sources.scratch import materialize

Weighting = Callable[[DataFrame], DataFrame]
RANGE_BITS = 12


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that assigns the given weights by source and excludes unlisted sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [when(col("source").eqNullSafe(name), w) for name, w in weights.items()]
        return sources.withColumn("weight", coalesce(*cases, lit(0)))

    return assign_weights


def cycled_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns weights round-robin, in source code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_df = with_rank(sources, [asc_nulls_last("source")])
        weight_index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked_df.select(
            *sources.columns, lit(list(weights))[weight_index].alias("weight")
        )

    return assign_weights


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column to a DataFrame of ``source``, ``source_size`` and ``weight``.

    The total budget, ``share`` times the combined source size, is allocated by weight. Each target
    is capped at ``max_epochs`` times its source's size, and any excess is redistributed among the
    other sources.
    """
    sources = materialize(sources.withColumn("weight", col("weight").cast("double")))
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    total_budget = collect_literal(sources, F.sum("source_size") * float(share))

    # Sources reach their caps in this order. Assuming all sources before a given one are capped
    # gives a lower bound on tokens per unit of weight; the true cutoff gives the largest bound.
    order = [try_divide(cap, weight), col("source")]
    cumulative_df = with_running_totals(
        sources.filter(weight > 0), order, {"limits": cap, "weights": weight}
    )
    uncapped_weight = col("weights_total") - col("weights") + weight
    tokens_per_weight = collect_literal(
        cumulative_df,
        F.max(try_divide(total_budget - (col("limits") - cap), uncapped_weight)),
    )
    target = when(weight > 0, least(cap, tokens_per_weight * weight)).otherwise(0.0)
    return sources.withColumn("target", target)


def _source_join_key() -> Column:
    """Return a non-null join key for ``source``, so that null sources join like any other."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit(""))


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: float = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's token allocation from ``doc_id``, ``source`` and ``size``.

    Adds ``source_size``, ``target``, ``offset`` (the total size of preceding documents in the
    source) and ``taken`` (tokens allocated across all epochs). One document per source is truncated
    as needed so that ``taken`` sums to the rounded target. The result is deterministic.

    Null is treated as a separate source, and a null or negative size as 0. Duplicate rows are
    counted separately. Rows with the same id (including null) and size are adjacent in the sort
    order. A document longer than the budget is truncated like any other. Empty input produces empty
    output.
    """
    source_col, range_col, plan_col = (
        unique_column_name(docs, name) for name in ("_source", "_range", "_plan")
    )
    size = greatest(col("size").cast("long"), lit(0))
    sort_key = xxhash64(col("doc_id").cast("long"), size, lit(seed))
    keyed_df = docs.withColumns(
        {
            source_col: _source_join_key(),
            range_col: shiftright(sort_key, 64 - RANGE_BITS),
        }
    )

    range_totals_df = materialize(
        keyed_df.groupBy("source", source_col, range_col).agg(
            F.sum(size).alias("total")
        )
    )
    source_sizes_df = range_totals_df.groupBy("source", source_col).agg(
        F.sum("total").alias("source_size")
    )
    targets_df = compute_source_targets(weighting(source_sizes_df), share, max_epochs)
    preceding_window = Window.orderBy(range_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_start = zeroifnull(
        F.sum("total").over(preceding_window.partitionBy(source_col))
    ).alias("start")
    starts_df = range_totals_df.select(source_col, range_col, range_start).join(
        targets_df, source_col
    )
    plans_df = starts_df.select(
        source_col, range_col, struct("source_size", "target", "start").alias(plan_col)
    )

    range_window = preceding_window.partitionBy(source_col, range_col).orderBy(
        sort_key, "doc_id", size
    )
    offset = col(plan_col)["start"] + zeroifnull(F.sum(size).over(range_window))
    source_size = col(plan_col)["source_size"]
    target = col(plan_col)["target"]
    offsets_df = keyed_df.join(
        materialize(plans_df), [source_col, range_col]
    ).withColumns({"source_size": source_size, "target": target, "offset": offset})

    budget = least(F.round(target).cast("long"), floor(source_size * max_epochs))
    remainder = zeroifnull(try_mod(budget, source_size))
    full_epochs = zeroifnull(try_divide(budget - remainder, source_size)).cast("long")
    partial_size = greatest(lit(0), least(size, remainder - col("offset")))
    return offsets_df.withColumn("taken", full_epochs * size + partial_size).drop(
        source_col, range_col, plan_col
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Apply a mix plan whose ``size`` is the word count of ``text``.

    Each document produces one row per zero-based ``epoch`` that includes any of it; documents with
    no words produce none. If the budget ends mid-document, that row's text is truncated after the
    last allocated word. ``size`` is updated to the row's word count.
    """
    epochs = expr("sequence(0, CAST((taken - 1) DIV size AS INT))")
    exploded_df = plan.filter("taken > 0").withColumn("epoch", explode(epochs))
    num_words = least(col("size"), col("taken") - col("epoch") * col("size")).cast(
        "int"
    )
    spaced_words = split(
        "text", f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})", num_words + 1
    )
    truncated_text = array_join(F.slice(spaced_words, 1, num_words), "")
    text = when(num_words < col("size"), truncated_text).otherwise(col("text"))
    return exploded_df.withColumns({"text": text, "size": num_words.cast("long")})
