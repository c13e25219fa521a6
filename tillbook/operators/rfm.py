"""Recency, frequency and monetary value (RFM) per customer, with scores and labels.

Where a function accepts grouping columns ``by``, such as a country or a month, customers are
aggregated and compared within their group only.
"""

from collections.abc import Sequence
from itertools import compress, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, explode, greatest, lit

from tillbook import rules
from tillbook.functions import labels
from tillbook.functions.columns import single_row_df
from tillbook.functions.dates import add_days
from tillbook.functions.measures import safe_divide, total
from tillbook.operators.joins import label_join, with_summary
from tillbook.operators.quantiles import (
    Measure,
    percentiles_equal,
    exceeds_percentile,
    compute_order_statistics,
    reaches_percentile,
    with_cut_points,
    drop_cut_points,
)
from tillbook.operators.ranking import with_rank
from tillbook.schema import quoted
from tillbook.sources.scratch import materialize

MEASURES = ("recency", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")
LABELS = ("is_top_20", "status")
BASIC_LABELS = ("segment", "is_churned")
SCORED_COLUMNS = ("customer_id", *MEASURES, *SCORES, *LABELS)


def get_snapshot_date(lines: DataFrame) -> DataFrame:
    """Return the reference date for recency: one day after the latest sale."""
    return lines.agg(add_days(F.max("invoice_date"), 1).alias("snapshot"))


def aggregate_customer_totals(
    lines: DataFrame, by: Sequence[str] = (), extras: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate ``last_purchase``, ``frequency`` (invoices) and ``monetary`` (spend) per customer.

    ``extras`` are additional aggregate expressions to compute in the same pass.
    """
    return lines.groupBy(*by, "customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        count_distinct("invoice_no").alias("frequency"),
        total("sales").alias("monetary"),
        *extras,
    )


def aggregate_customer_spend(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`aggregate_customer_totals`, but omit ``frequency`` to save an invoice shuffle."""
    return lines.groupBy(*by, "customer_id").agg(
        F.max("invoice_date").alias("last_purchase"), total("sales").alias("monetary")
    )


def with_recency(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``recency`` to materialized customer totals. It is at least 1, or null without a date."""
    latest_df = customers.groupBy(*by).agg(F.max("last_purchase").alias("_latest"))
    recency = labels.recency("last_purchase", "_latest")
    return (
        with_summary(customers, latest_df, by)
        .withColumn("recency", recency)
        .drop("_latest")
    )


def materialize_customer_spend(lines: DataFrame) -> DataFrame:
    """Materialize ``monetary`` per customer so that thresholds can be computed from it."""
    return materialize(aggregate_customer_spend(lines).drop("last_purchase"))


def compute_customer_recency(lines: DataFrame) -> DataFrame:
    """Compute ``last_purchase`` and ``recency`` per customer."""
    return with_recency(materialize(aggregate_customer_spend(lines).drop("monetary")))


def compute_customer_rfm(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per customer with ``last_purchase`` and the RFM measures."""
    return with_recency(materialize(aggregate_customer_totals(lines, by)), by)


def with_status(customers: DataFrame, churn_days: int = rules.CHURN_DAYS) -> DataFrame:
    """Add ``status``: 'Churned' when recency exceeds ``churn_days``, else 'Active'."""
    return customers.withColumn(
        "status", labels.churn_status_label(labels.has_churned("recency", churn_days))
    )


def with_value_label(
    customers: DataFrame,
    by: Sequence[str] = (),
    percentile: int = rules.HIGH_VALUE_PERCENTILE,
) -> DataFrame:
    """Add ``is_top_20`` to materialized customer totals. Ties at the threshold are included."""
    cut_points_df = with_cut_points(customers, ["monetary"], [percentile], by)
    label = labels.segment_label(reaches_percentile("monetary", percentile))
    return drop_cut_points(cut_points_df.withColumn("is_top_20", label))


def with_labels(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``recency``, ``is_top_20`` and ``status`` to materialized customer totals."""
    return with_status(with_value_label(with_recency(customers, by), by))


def build_labelled_customers(lines: DataFrame) -> DataFrame:
    """Return ``last_purchase``, ``monetary``, ``recency`` and both labels for each customer."""
    return with_labels(materialize(aggregate_customer_spend(lines)))


def score_percentiles(bins: int = rules.SCORE_BINS) -> range:
    """Return the percentiles that separate ``bins`` equal-sized groups."""
    if bins < 2 or 100 % bins:
        raise ValueError(
            f"the number of bins must be at least 2 and divide 100, not {bins}"
        )
    return range(100 // bins, 100, 100 // bins)


class RfmScorer:
    """Compute bin edges once from materialized customer measures and derive RFM scores from them.

    Equal recency values get the same score, as do equal monetary values. Most customers tie on
    frequency, so it is scored by rank, with ties broken by customer id.
    """

    STANDING = Measure("frequency", tie_break="customer_id")
    SCORED_BY = ("recency", STANDING, "monetary")

    def __init__(
        self,
        customers: DataFrame,
        by: Sequence[str] = (),
        bins: int = rules.SCORE_BINS,
        percentile: int = rules.HIGH_VALUE_PERCENTILE,
    ):
        self.bins, self.percentile = bins, percentile
        self.edges = (0, *score_percentiles(bins), 100)
        self._cut = with_cut_points(
            customers, self.SCORED_BY, sorted({*self.edges, percentile}), by
        )

    def _edges_below(self, measure: Measure | str) -> Column:
        return sum(
            exceeds_percentile(measure, edge).cast("int") for edge in self.edges[1:-1]
        )

    def scores(self) -> DataFrame:
        """Return the customers with their RFM scores (1 is worst) and ``is_top_20``."""
        scores = {
            "r_score": self.bins - self._edges_below("recency"),
            "f_score": 1 + self._edges_below(self.STANDING),
            "m_score": 1 + self._edges_below("monetary"),
            "is_top_20": labels.segment_label(
                reaches_percentile("monetary", self.percentile)
            ),
        }
        return drop_cut_points(self._cut.withColumns(scores))

    def coinciding_edges(self) -> list[str]:
        """Return the measures whose ties produce duplicate bin edges, leaving a score unused."""
        duplicate_edge_flags = [
            bool_or(
                greatest(
                    *[
                        percentiles_equal(measure, *pair)
                        for pair in pairwise(self.edges)
                    ]
                )
            )
            for measure in self.SCORED_BY
        ]
        return list(compress(MEASURES, self._cut.agg(*duplicate_edge_flags).first()))


def with_scores(
    customers: DataFrame,
    by: Sequence[str] = (),
    bins: int = rules.SCORE_BINS,
    percentile: int = rules.HIGH_VALUE_PERCENTILE,
) -> DataFrame:
    """Add the RFM scores and ``is_top_20`` to materialized measures; see :class:`RfmScorer`."""
    return RfmScorer(customers, by, bins, percentile).scores()


def build_scored_customers(
    lines: DataFrame,
    by: Sequence[str] = (),
    churn_days: int = rules.CHURN_DAYS,
    percentile: int = rules.HIGH_VALUE_PERCENTILE,
) -> DataFrame:
    """Build the scored customer table: measures, quintile scores, value label and churn status."""
    scored_df = with_scores(compute_customer_rfm(lines, by), by, percentile=percentile)
    return with_status(scored_df, churn_days).select(*by, *SCORED_COLUMNS)


def with_lifetime_value(customers: DataFrame) -> DataFrame:
    """Add the historical ``customer_ltv`` and ``average_order_value`` (null without invoices)."""
    return customers.withColumns(
        {
            "customer_ltv": col("monetary"),
            "average_order_value": safe_divide("monetary", "frequency"),
        }
    )


def with_churn_flag(
    customers: DataFrame, churn_days: int = rules.CHURN_DAYS
) -> DataFrame:
    """Add ``is_churned``: 1 when recency exceeds ``churn_days``, else 0."""
    return customers.withColumn(
        "is_churned", labels.has_churned("recency", churn_days).cast("int")
    )


def with_segment(
    customers: DataFrame, percentile: int = rules.HIGH_VALUE_PERCENTILE
) -> DataFrame:
    """Add ``segment``, the basic export's value label, to materialized customer totals."""
    cut_points_df = with_cut_points(customers, ["monetary"], [percentile])
    return drop_cut_points(
        cut_points_df.withColumn(
            "segment", labels.segment(reaches_percentile("monetary", percentile))
        )
    )


def with_basic_labels(
    totals: DataFrame, preset: rules.Preset = rules.BASIC
) -> DataFrame:
    """Derive RFM measures, LTV, order value, churn flag and segment from materialized totals."""
    customers = with_lifetime_value(
        with_recency(totals).select("customer_id", *MEASURES)
    )
    return with_segment(
        with_churn_flag(customers, preset.churn_days), preset.percentile
    )


def build_basic_customers(
    lines: DataFrame, preset: rules.Preset = rules.BASIC
) -> DataFrame:
    """Build the basic customer table; see :func:`with_basic_labels`."""
    return with_basic_labels(materialize(aggregate_customer_totals(lines)), preset)


def with_frequency_rank(customers: DataFrame) -> DataFrame:
    """Add ``frequency_rank``: the 1-based rank by ascending frequency, then by customer id."""
    ranked_df = with_rank(
        customers, ["frequency", "customer_id"], name="frequency_rank"
    )
    return ranked_df.drop("frequency_rank_total")


def label_lines(
    lines: DataFrame, customers: DataFrame, columns: Sequence[str] = LABELS
) -> DataFrame:
    """Join ``columns`` from a materialized customer table onto each customer's invoice lines."""
    lines = lines.drop(*columns)
    joined_df = label_join(
        lines, customers.select("customer_id", *columns), "customer_id"
    )
    return joined_df.select(*map(quoted, lines.columns), *columns)


def compute_cut_points(
    customers: DataFrame,
    measures: Sequence[str] = MEASURES,
    bins: int = rules.SCORE_BINS,
) -> DataFrame:
    """Compute the bin ``edge`` of each ``measure`` at each score ``percentile`` from 0 to 100.

    A measure that is null for all customers gets null edges.
    """
    percentiles = [0, *score_percentiles(bins), 100]
    edges_df = compute_order_statistics(customers, measures, percentiles)
    grid_df = single_row_df(
        customers.sparkSession, measure=explode(lit(list(measures)))
    )
    grid_df = grid_df.withColumn("percentile", explode(lit(percentiles)))
    join_keys = ["measure", "percentile"]
    return grid_df.join(edges_df, join_keys, "left").select(*join_keys, "edge")
