"""Exact product co-occurrence counts for baskets of any size.

Uses the stripes pattern instead of exploding baskets into pairs. Each task aggregates its baskets
into one stripe of counts per product, Spark shuffles the stripes by product, and the merge emits
only the partners a report needs. Even a hot product emits just one stripe per block of baskets.

A placeholder invoice number can cover the whole catalogue. Such *bulk* baskets are never collected
into arrays. Products that occur in exactly the same bulk baskets form a *cohort*, and overlaps are
counted once per cohort pair, so one basket of a million products is one cohort and one overlap.
Overlaps are never fully materialized: each report filters them to those it needs.
"""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from tillbook.functions.measures import total
from tillbook.operators import stripes
from tillbook.operators.cleaning import drop_nulls
from tillbook.operators.joins import lookup_join, get_shuffle_partitions, with_summary
from tillbook.operators.tasks import estimate_task_count
from tillbook.sources.scratch import materialize

# Baskets with more distinct products than this are treated as bulk baskets.
ORDINARY_BASKET = 2_000
# Approximate maximum number of partners per product that one task merges.
TILE_PRODUCTS = 2_000_000
# Approximate number of a bulk basket's cohorts that one task joins to all its other cohorts.
TILE_COHORTS = 256


def as_partner(products: DataFrame) -> DataFrame:
    """Rename ``stock_code`` to ``partner`` and prefix the other columns with ``partner_``."""
    names = [
        "partner" if name == "stock_code" else f"partner_{name}"
        for name in products.columns
    ]
    return products.toDF(*names)


def collect_baskets(items: DataFrame) -> DataFrame:
    """Collect each invoice's sorted, distinct ``products``. Basket size must be bounded."""
    products = sort_array(collect_set("stock_code")).alias("products")
    return items.groupBy("invoice_no").agg(products)


def _find_large_invoices(items: DataFrame, size: int) -> DataFrame:
    """Materialize the invoice numbers that have more than ``size`` rows."""
    row_counts = items.groupBy("invoice_no").count()
    return materialize(row_counts.filter(col("count") > size).select("invoice_no"))


def _split_by_invoices(items: DataFrame, invoices: DataFrame) -> list[DataFrame]:
    """Split ``items`` into the rows that match ``invoices`` and those that do not."""
    return [
        lookup_join(items, invoices, ["invoice_no"], how)
        for how in ("left_semi", "left_anti")
    ]


def count_cooccurrences(
    baskets: DataFrame, catalogue: DataFrame, k: int | None = None
) -> DataFrame:
    """Count the collected ``baskets`` that contain each ``stock_code`` and ``partner`` pair.

    The materialized ``catalogue`` holds every product's ``support``, plus the ``needed`` and
    ``slack`` used to prune its partners; see :func:`tillbook.operators.stripes.merge_stripes`.
    """
    num_products, num_items = catalogue.agg(F.count("*"), total("support")).first()
    num_tiles = num_products // TILE_PRODUCTS + 1
    partial_stripes = (
        baskets.select("products")
        .filter("size(products) > 1")
        .mapInArrow(partial(stripes.count_stripes, tiles=num_tiles), stripes.STRIPES)
    )
    candidates = catalogue.filter("needed <= support").select(
        "stock_code", "needed", "slack"
    )
    items = baskets.select(explode("products").alias("stock_code"))
    return (
        lookup_join(partial_stripes, candidates, ["stock_code"], skewed_like=items)
        .repartition(
            estimate_task_count(baskets.sparkSession, num_items), "stock_code", "tile"
        )
        .sortWithinPartitions("stock_code", "tile")
        .mapInArrow(partial(stripes.merge_stripes, k=k), stripes.PARTNERS)
    )


@dataclass(frozen=True)
class Baskets:
    """The distinct products of every invoice, and the materialized tables derived from them.

    ``ordinary`` has one row per basket with a ``products`` array. ``bulk_items`` has one row per
    bulk basket and product, and is None if there are no bulk baskets.
    """

    ordinary: DataFrame
    bulk_items: DataFrame | None
    count: int

    @classmethod
    def of(cls, lines: DataFrame, ordinary_size: int = ORDINARY_BASKET) -> "Baskets":
        """Build baskets from the lines with a non-null invoice number and stock code."""
        items = drop_nulls(lines, "invoice_no", "stock_code").select(
            "invoice_no", "stock_code"
        )
        bulk_items, bulk_count = None, 0
        large_invoices = _find_large_invoices(items, ordinary_size)
        if not large_invoices.isEmpty():
            # A large invoice may fall within the ordinary basket size after deduplication.
            large_invoice_items, items = _split_by_invoices(items, large_invoices)
            large_invoice_items = materialize(large_invoice_items.distinct())
            bulk_invoices = _find_large_invoices(large_invoice_items, ordinary_size)
            if bulk_count := bulk_invoices.count():
                bulk_items, large_invoice_items = _split_by_invoices(
                    large_invoice_items, bulk_invoices
                )
            items = items.unionByName(large_invoice_items)
        ordinary = materialize(collect_baskets(items))
        return cls(ordinary, bulk_items, ordinary.count() + bulk_count)

    @property
    def has_bulk(self) -> bool:
        """Whether there are any bulk baskets."""
        return self.bulk_items is not None

    @cached_property
    def supports(self) -> DataFrame:
        """Per-product counts of all baskets (``support``) and of bulk baskets (``in_bulk``)."""
        items = self.ordinary.selectExpr(
            "explode(products) AS stock_code", "false AS is_bulk"
        )
        if self.has_bulk:
            items = items.union(self.bulk_items.selectExpr("stock_code", "true"))
        counts = F.count("*").alias("support"), count_if("is_bulk").alias("in_bulk")
        return materialize(items.groupBy("stock_code").agg(*counts))

    @cached_property
    def cohorts(self) -> DataFrame:
        """The ``cohort`` of each product in a bulk basket: a 128-bit hash of its bulk invoices."""
        hash_parts = [
            F.hex(bit_xor(xxhash64(lit(seed), "invoice_no"))) for seed in (0, 1)
        ]
        digest = concat_ws("-", *hash_parts).alias("cohort")
        return materialize(self.bulk_items.groupBy("stock_code").agg(digest))

    @cached_property
    def _cohort_items(self) -> DataFrame:
        """A materialized table with one row per bulk basket and cohort in it."""
        members = lookup_join(self.bulk_items, self.cohorts, ["stock_code"])
        return materialize(members.select("invoice_no", "cohort").distinct())

    def overlaps(self, cohort_attrs: DataFrame) -> DataFrame:
        """Count the bulk baskets ``shared`` by each ``cohort`` and ``partner_cohort`` pair.

        Self-pairs are included. ``cohort_attrs`` has one row per cohort, and its columns are added
        for both sides of the pair. The result can be quadratic in the number of cohorts per basket,
        so it must be filtered before it is materialized.
        """
        members = lookup_join(self._cohort_items, materialize(cohort_attrs), ["cohort"])
        num_tiles = expr(f"count(*) DIV {TILE_COHORTS} + 1 AS tiles")
        tile_counts = self._cohort_items.groupBy("invoice_no").agg(num_tiles)
        members = with_summary(members, tile_counts, ["invoice_no"])
        tiled = members.withColumn("tile", pmod(xxhash64("cohort"), "tiles")).drop(
            "tiles"
        )
        renames = dict(zip(cohort_attrs.columns, as_partner(cohort_attrs).columns))
        replicated = members.withColumnsRenamed(renames).withColumn(
            "tile", expr("explode(sequence(0L, tiles - 1))")
        )
        keys = ["invoice_no", "tile"]
        pairs = tiled.repartition(get_shuffle_partitions(members), *keys).join(
            replicated, keys
        )
        return pairs.groupBy(*renames, *renames.values()).agg(
            F.count("*").alias("shared")
        )

    def partners(self, min_baskets: Column, k: int | None = None) -> DataFrame:
        """Count the ordinary ``baskets`` that contain each ``stock_code`` and ``partner`` pair.

        Partners are pruned to those that, once bulk baskets are added, could reach ``min_baskets``
        (an expression over ``support``) and rank in the product's top ``k``.
        """
        slack = col("in_bulk")
        catalogue = self.supports.withColumns(
            {"needed": min_baskets - slack, "slack": slack}
        )
        return count_cooccurrences(self.ordinary, catalogue, k)

    def add_bulk(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's shared bulk baskets to its count of ordinary ``baskets``."""
        if not self.has_bulk:
            return pairs
        enriched = lookup_join(materialize(pairs), self.cohorts, ["stock_code"], "left")
        enriched = materialize(
            lookup_join(enriched, as_partner(self.cohorts), ["partner"], "left")
        )
        keys = ["cohort", "partner_cohort"]
        items = self._cohort_items
        cohort_pairs = materialize(drop_nulls(enriched, *keys).select(*keys).distinct())
        partner_items = items.withColumnRenamed("cohort", "partner_cohort")
        shared = lookup_join(
            lookup_join(cohort_pairs, items, ["cohort"]),
            partner_items,
            partner_items.columns,
            "left_semi",
        )
        enriched = with_summary(
            enriched, shared.groupBy(*keys).agg(F.count("*").alias("shared")), keys
        )
        return enriched.selectExpr(
            "stock_code", "partner", "baskets + nvl(shared, 0) AS baskets"
        )
