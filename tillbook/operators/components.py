"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with path length, and no task has to hold an entire component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, lit

from tillbook.functions.columns import explode_records
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import loop_scope, materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its component.

    The root is the component's smallest node, and has no row of its own.
    """
    oriented_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    with loop_scope(edges.sparkSession) as next_iteration:
        current_edges = materialize(oriented_edges.filter("node > root").distinct())
        while not _is_star_forest(current_edges):
            next_iteration()
            current_edges = _small_star(_large_star(current_edges))
    return current_edges


def sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce a graph that is too dense to materialize to fewer edges with the same connectivity.

    ``edges`` is evaluated twice. The first pass connects each node to its minimum neighbour; the
    second keeps only edges between the resulting components.
    """
    edges = edges.toDF("node", "root")
    components = find_connected_components(edges.groupBy("node").agg(F.min("root")))
    for endpoint in edges.columns:
        joined = lookup_join(
            edges,
            components.toDF(endpoint, "group"),
            [endpoint],
            "left",
            skewed_like=components,
        )
        edges = joined.withColumn(endpoint, coalesce("group", endpoint)).select(
            "node", "root"
        )
    return components.unionByName(edges.filter("node != root").distinct())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return materialize(
        joined.select("node", coalesce("lowest", "root").alias("root")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges), ["node"])
    new_edges = joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )
    return materialize(new_edges.distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node that points to a root appears in no other edge."""
    endpoints = explode_records(
        {"end": c, "points": lit(c == "node")} for c in ("node", "root")
    )
    not_converged = bool_or("points") & (count("*") > 1)
    return (
        edges.select(endpoints)
        .groupBy("end")
        .agg(not_converged.alias("open"))
        .filter("open")
        .isEmpty()
    )
