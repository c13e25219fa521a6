"""Market basket analysis. A basket is the set of products on one invoice."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    struct,
)

from tillbook.functions.measures import safe_divide
from tillbook.operators.components import find_connected_components, sparsify_edges
from tillbook.operators.cooccurrence import (
    Baskets,
    as_partner,
    count_cooccurrences,
    collect_baskets,
)
from tillbook.operators.joins import lookup_join, with_summary
from tillbook.operators.ranking import top_k
from tillbook.sources.scratch import loop_scope, materialize


def _with_supports(pairs: DataFrame, baskets: Baskets) -> DataFrame:
    pairs_with_support = lookup_join(pairs, baskets.supports, ["stock_code"])
    return lookup_join(pairs_with_support, as_partner(baskets.supports), ["partner"])


def find_top_k_cooccurrences(baskets: Baskets, k: int) -> DataFrame:
    """Compute and materialize each product's exact top ``k`` partners by shared ``baskets``."""
    pairs = baskets.partners(lit(1), k)
    if baskets.has_bulk:
        pairs = baskets.add_bulk(
            pairs.unionByName(
                _find_bulk_candidates(baskets, k).withColumn("baskets", lit(0))
            )
            .groupBy("stock_code", "partner")
            .agg(F.sum("baskets").alias("baskets"))
        )
    return materialize(top_k(pairs, k, [desc("baskets"), "partner"], ["stock_code"]))


def compute_pair_affinity(baskets: Baskets, k: int = 10) -> DataFrame:
    """Return each product's top ``k`` co-occurring products, with ``confidence`` and ``lift``."""
    confidence = safe_divide("baskets", "support")
    return _with_supports(find_top_k_cooccurrences(baskets, k), baskets).select(
        "stock_code",
        "rank",
        "partner",
        "baskets",
        confidence.alias("confidence"),
        safe_divide(
            confidence, safe_divide("partner_support", lit(baskets.count))
        ).alias("lift"),
    )


def _find_bulk_candidates(baskets: Baskets, k: int) -> DataFrame:
    """Return the partners that could reach a product's top ``k`` on bulk baskets alone.

    Such a partner is outranked by all that sort before it by shared bulk baskets and then by stock
    code, so the first ``k`` suffice, plus one in case the product itself is among them.
    """
    top_members = top_k(baskets.cohorts, k + 1, ["stock_code"], ["cohort"])
    representatives = top_members.filter("rank = 1").select("cohort", "stock_code")
    # k + 1 cohorts suffice: each has a member that outranks all members of lower-ranked cohorts.
    top_cohorts = top_k(
        baskets.overlaps(representatives),
        k + 1,
        [desc("shared"), "partner"],
        ["cohort"],
    )
    top_cohorts = materialize(top_cohorts.select("cohort", "partner_cohort", "shared"))
    candidates = lookup_join(
        top_cohorts,
        materialize(as_partner(top_members.drop("rank"))),
        ["partner_cohort"],
    )
    top_candidates = materialize(
        top_k(candidates, k + 1, [desc("shared"), "partner"], ["cohort"])
    )
    pairs = lookup_join(baskets.cohorts, top_candidates, ["cohort"])
    return pairs.filter("stock_code != partner").select("stock_code", "partner")


def find_product_families(
    baskets: Baskets, min_baskets: int = 3, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group products into families: connected components labelled by their smallest stock code.

    Two products have an edge when they share at least ``min_baskets`` baskets and the Jaccard
    similarity of their basket sets is at least ``min_jaccard``.
    """
    # Prune by the first product's support, which is a lower bound on the size of the union.
    min_shared = expr(
        f"support * {min_jaccard.numerator} DIV {min_jaccard.denominator}"
    )
    candidates = baskets.partners(greatest(min_shared, lit(min_baskets)))
    pairs = materialize(baskets.add_bulk(candidates.filter("stock_code < partner")))
    shared_count = col("baskets")
    union_count = expr("support + partner_support - baskets")
    is_similar = (
        shared_count * min_jaccard.denominator >= union_count * min_jaccard.numerator
    )
    is_edge = is_similar & (shared_count >= min_baskets)
    edges = (
        _with_supports(pairs, baskets).filter(is_edge).select("stock_code", "partner")
    )
    if baskets.has_bulk:
        edges = edges.union(sparsify_edges(_build_bulk_edges(baskets, is_edge)))
    components = find_connected_components(edges)
    members = lookup_join(
        baskets.supports,
        components.withColumnRenamed("node", "stock_code"),
        ["stock_code"],
        "left",
    ).select("stock_code", coalesce("root", "stock_code").alias("family"))
    sizes = members.groupBy("family").agg(count("*").alias("family_size"))
    return with_summary(members, sizes, ["family"]).select(
        "stock_code", "family", "family_size"
    )


def _build_bulk_edges(baskets: Baskets, is_edge: Column) -> DataFrame:
    """Build edges that preserve the connectivity implied by bulk baskets alone.

    The shared count between two cohorts is fixed, so similarity rises as partner support falls.
    A product with an edge to any member of a cohort therefore has one to its lowest-support member.
    """
    members = materialize(
        baskets.cohorts.join(baskets.supports.drop("in_bulk"), "stock_code")
    )
    representatives = top_k(members, 1, ["support", "stock_code"], ["cohort"]).drop(
        "rank"
    )
    cohort_edges = (
        baskets.overlaps(representatives)
        .withColumnRenamed("shared", "baskets")
        .filter(is_edge)
    )
    candidate_edges = cohort_edges.drop("stock_code", "support").join(members, "cohort")
    return candidate_edges.filter(is_edge).select("stock_code", "partner")


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int = 5, min_support: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Find all frequent itemsets of two or more products.

    An itemset is frequent if it occurs in at least ``min_baskets`` baskets and at least a
    ``min_support`` fraction of all baskets. Infrequent products are pruned first.

    Itemsets grow by one product per iteration, in stock code order. Each row holds a frequent
    ``prefix`` and the later ``products`` of one basket that keep it frequent, so an itemset is only
    counted when two of its subsets are known to be frequent. Identical rows are merged and counts
    are combined map-side before the shuffle, so very common products do not cause skew.
    """
    min_count = max(min_baskets, math.ceil(min_support * baskets.count))
    # At most (mean basket size / min_support) products are frequent, which bounds the array sizes.
    frequent_items = materialize(baskets.supports.filter(col("support") >= min_count))
    items = baskets.ordinary.select(
        "invoice_no", explode("products").alias("stock_code")
    )
    if baskets.has_bulk:
        items = items.unionByName(baskets.bulk_items)
    projected = collect_baskets(
        lookup_join(items, frequent_items, ["stock_code"], "left_semi")
    )
    projected = materialize(projected.filter("size(products) > 1"))
    catalogue = frequent_items.withColumns({"needed": lit(min_count), "slack": lit(0)})
    pairs = count_cooccurrences(projected, catalogue).filter("stock_code < partner")
    counts = pairs.selectExpr(
        "array(stock_code) AS prefix", "partner AS product", "baskets"
    )
    projected = projected.selectExpr(
        "CAST(array() AS ARRAY<STRING>) AS prefix", "products", "1L AS baskets"
    )

    itemsets = None
    with loop_scope(projected.sparkSession) as next_iteration:
        while itemsets is None or not projected.isEmpty():
            next_iteration()
            extensions = collect_list(struct("product", "baskets")).alias("extensions")
            new_itemsets = (
                counts.filter(col("baskets") >= min_count)
                .groupBy("prefix")
                .agg(extensions)
            )
            itemsets = materialize(
                new_itemsets if itemsets is None else new_itemsets.union(itemsets)
            )
            projected = materialize(
                lookup_join(_extend_prefixes(projected), itemsets, ["prefix"])
                .withColumn(
                    "products", array_intersect("products", "extensions.product")
                )
                .groupBy("prefix", "products")
                .agg(F.sum("baskets").alias("baskets"))
                .filter("size(products) > 1")
            )
            counts = (
                _extend_prefixes(projected)
                .withColumn(
                    "product", expr("explode(slice(products, pos + 2, size(products)))")
                )
                .groupBy("prefix", "product")
                .agg(F.sum("baskets").alias("baskets"))
            )
    return itemsets.select("prefix", inline("extensions")).select(
        concat_ws("|", "prefix", "product").alias("products"),
        (size("prefix") + 1).alias("size"),
        "baskets",
    )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Explode ``products`` and append the product at each ``pos`` to its row's ``prefix``."""
    exploded = projected.select("*", posexplode("products").alias("pos", "last"))
    return exploded.withColumn("prefix", array_append("prefix", col("last")))
