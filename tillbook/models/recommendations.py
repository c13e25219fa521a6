"""Recommend products to each customer based on co-occurrence and popularity.

A product's score is its share of all buyers, plus a weighted vote from each of the customer's
purchased products that frequently co-occurs with it. Only products with a vote and the most
popular unpurchased products can rank highest. Scoring just these candidates gives the same results
as scoring the whole catalogue, at a cost proportional to the purchase history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
)

from tillbook import rules
from tillbook.functions.dates import add_days
from tillbook.functions.measures import total
from tillbook.models.evaluation import Backtest
from tillbook.operators.cleaning import drop_nulls
from tillbook.operators.cooccurrence import Baskets, as_partner
from tillbook.operators.joins import collect_literal, fits_broadcast, lookup_join
from tillbook.operators.ranking import top_k, with_rank
from tillbook.operators.tasks import estimate_task_count
from tillbook.sources.scratch import materialize

OWNED = ("customer_id", "stock_code")
# Added to a product's support to smooth the confidence that ``strength`` is based on.
DAMPING_BASKETS = 10
# Weight of co-occurrence votes relative to a product's share of all buyers.
VOTE_WEIGHT = 0.3
# Popularity ranks per page, so that a customer's purchases on one page fit in a bigint bitmask.
PAGE = 64
# A customer's votes are aggregated in buckets (``tile``) of this many popularity ranks.
TILE_PLACES = 65_536
# For task sizing: this many votes take about as much memory as one invoice line.
VOTES_PER_ROW = 4


class Recommender:
    """An item-to-item recommender trained on the given lines.

    Products are indexed by ``place``, their zero-based rank by distinct buyers. Individual votes
    are never shuffled: they are packed into arrays per product and rank bucket (``tile``), and
    summed in the task that explodes them. Unless the model is small enough to broadcast, work is
    partitioned by customer and tile, so customers with many purchased products do not cause skew.

    A pair's strength is its smoothed confidence, excluding the first shared basket, minus
    ``shrinkage``. This smoothly suppresses chance co-occurrences; lower shrinkage leaves more votes
    to aggregate. Pairs that co-occur only on placeholder invoices, which can span the catalogue,
    are ignored.
    """

    def __init__(self, lines: DataFrame, k: int = 10, shrinkage: float = 0.05):
        if not 0 < k <= PAGE:
            raise ValueError(f"a list holds from 1 to {PAGE} products, not {k}")
        self.k, self.shrinkage = k, shrinkage
        self.lines = drop_nulls(lines, "stock_code")
        purchases = materialize(
            self.lines.groupBy(*OWNED).agg(count("*").alias("times"))
        )
        self.customers = purchases.select("customer_id").distinct().count()
        buyer_counts = purchases.groupBy("stock_code").agg(count("*").alias("buyers"))
        popularity = with_rank(buyer_counts, [desc("buyers"), "stock_code"])
        self.chart = materialize(
            popularity.selectExpr("stock_code", "buyers", "rank - 1 AS place")
        )
        ranked_purchases = lookup_join(purchases, self.chart, ["stock_code"])
        self.owned = ranked_purchases.select("customer_id", "place", "times")
        self.unowned = materialize(self._first_unowned_places())
        self.popular = lookup_join(self.unowned, self.chart, ["place"])

    def _first_unowned_places(self) -> DataFrame:
        """Return popularity ranks that include each customer's top ``k`` unpurchased products.

        These are on the first page of the ranking or directly after a page with fewer than ``k``
        unpurchased products. Only the first ``k`` unpurchased ranks of each such page are returned.
        """
        page = expr(f"place DIV {PAGE} AS page")
        page_bitmasks = self.owned.groupBy("customer_id", page).agg(
            expr(f"bit_or(shiftleft(1L, int(place % {PAGE}))) AS taken")
        )
        candidate_page = f"IF(bit_count(~taken) < {self.k}, page + 1, 0)"
        page_rows = (
            f"stack(3, page, taken, false, 0L, 0L, true, {candidate_page}, 0L, true)"
        )
        unset_bits = (
            f"filter(sequence(0, {PAGE - 1}), slot -> bit_get(taken, slot) = 0)"
        )
        return (
            page_bitmasks.selectExpr(
                "customer_id", f"{page_rows} AS (page, taken, listed)"
            )
            .groupBy("customer_id", "page")
            .agg(bit_or("taken").alias("taken"), bool_or("listed").alias("listed"))
            .filter("listed")
            .selectExpr(
                "customer_id",
                "page",
                f"explode(slice({unset_bits}, 1, {self.k})) AS slot",
            )
            .selectExpr("customer_id", f"page * {PAGE} + slot AS place")
        )

    def _links(self) -> DataFrame:
        """Compute and materialize the association ``strength`` of each product-partner pair."""
        baskets = Baskets.of(self.lines)
        smoothed_support = col("support") + DAMPING_BASKETS
        pairs = (
            baskets.add_bulk(
                baskets.partners(floor(smoothed_support * self.shrinkage) + 2)
            )
            .join(baskets.supports, "stock_code")
            .withColumn(
                "strength", (col("baskets") - 1) / smoothed_support - self.shrinkage
            )
            .filter("strength > 0")
            .join(self.chart, "stock_code")
        )
        pairs = lookup_join(materialize(pairs), as_partner(self.chart), ["partner"])
        output_cols = "place", "buyers", "partner_place", "partner_buyers", "strength"
        return materialize(pairs.select(*output_cols))

    def _ballots(self, associations: DataFrame) -> DataFrame:
        """Pack candidates into arrays per ``place``, ``owned`` and ``tile``, and materialize them.

        A purchased product emits its partners, plus itself with a null strength to mark it for
        exclusion. An unpurchased product emits only itself, with a strength of 0.
        """
        self_pairs = self.chart.selectExpr(
            "place",
            "place AS partner_place",
            "buyers AS partner_buyers",
            "stack(2, true, double(NULL), false, 0D) AS (owned, strength)",
        )
        entries = (
            associations.drop("buyers")
            .withColumn("owned", lit(True))
            .unionByName(self_pairs)
        )
        fields = "partner_place", "partner_buyers", "strength"
        return materialize(
            entries.groupBy(
                "place", "owned", expr(f"partner_place DIV {TILE_PLACES} AS tile")
            )
            .agg(collect_list(struct(*fields)).alias("entries"))
            .select("place", "owned", "tile", *[f"entries.{name}" for name in fields])
        )

    def _votes(self) -> DataFrame:
        """Return every ``vote`` for a candidate ``place``, co-located by customer and ``tile``."""
        associations = self._links()
        packed_votes = self._ballots(associations)
        join_keys = ["place", "owned"]
        seed_items = self.owned.withColumn("owned", lit(True)).unionByName(
            self.unowned.withColumns({"times": lit(0), "owned": lit(False)})
        )
        (num_votes,) = (
            associations[["buyers"]]
            .union(self.chart[["buyers"]])
            .agg(total("buyers"))
            .first()
        )
        num_tasks = estimate_task_count(
            associations.sparkSession,
            (num_votes + self.k * self.customers) / VOTES_PER_ROW,
        )
        if fits_broadcast(packed_votes):
            joined = lookup_join(
                seed_items.repartition(num_tasks, "customer_id"),
                packed_votes,
                join_keys,
            )
        else:
            joined = lookup_join(seed_items, packed_votes, join_keys).repartition(
                num_tasks, "customer_id", "tile"
            )
        entries = "inline(arrays_zip(partner_place, partner_buyers, strength))"
        # Use fixed-point integers (millionths) so the sum does not depend on aggregation order.
        vote = expr("bigint(1e6 * strength * log2(1 + times))")
        return joined.selectExpr(
            "customer_id", "tile", "times", f"{entries} AS (place, buyers, strength)"
        ).withColumn("vote", vote)

    def most_popular(self) -> DataFrame:
        """Return the baseline: each customer's ``k`` unpurchased products with the most buyers."""
        return top_k(self.popular, self.k, ["place"], ["customer_id"]).select(
            *OWNED, "rank"
        )

    def recommend(self) -> DataFrame:
        """Return each customer's top ``k`` unpurchased products by score, with their ``rank``."""
        score = VOTE_WEIGHT * total("vote") / 1e6 + F.max("buyers") / max(
            self.customers, 1
        )
        candidates = (
            self._votes()
            .groupBy("customer_id", "tile", "place")
            .agg(score.alias("score"), count_if(isnull("vote")).alias("owned"))
            .filter("owned = 0")
        )
        top_candidates = top_k(
            candidates, self.k, [desc("score"), "place"], ["customer_id"]
        )
        recommendations = lookup_join(
            top_candidates, self.chart, ["place"], skewed_like=self.popular
        )
        return recommendations.select(*OWNED, "rank")


def backtest_recommendations(
    lines: DataFrame, output_dir: str, **model_params
) -> Backtest:
    """Hold out the last six months and compare the model's hits with the popularity baseline."""
    lines = drop_nulls(lines, "stock_code", "invoice_date")
    cutoff = collect_literal(lines, add_days(F.max("invoice_date"), -rules.CHURN_DAYS))
    is_train = col("invoice_date") <= cutoff
    model = Recommender(lines.filter(is_train), **model_params)
    holdout = materialize(
        lines.filter(~is_train).select(*OWNED, lit(True).alias("hit")).distinct()
    )

    predictions = materialize(
        model.recommend()
        .join(holdout, list(OWNED), "left")
        .select(
            "customer_id", "rank", "stock_code", isnotnull("hit").alias("bought_later")
        )
    )
    metrics = {
        "model_hits": predictions.filter("bought_later").count(),
        "popularity_hits": model.most_popular()
        .join(holdout, list(OWNED), "left_semi")
        .count(),
    }
    return Backtest(predictions, metrics).report(output_dir, "recommendation")
