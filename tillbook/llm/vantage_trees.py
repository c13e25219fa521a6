"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees.

Each node splits its fingerprints by distance to a vantage point (Yianilos, 1993). By the triangle
inequality, two fingerprints within ``reach`` of each other differ in that distance by at most
``reach``. If the two branches overlap by that margin, every close pair shares at least one branch,
so no cross-branch comparisons are needed.

Over all 64 bits, distances concentrate around 32 and the overlap would cover a third of each node.
The bits are therefore split into a few partitions, with one tree per partition. A close pair
differs by at most one bit in some partition, so each tree needs only a small overlap.

The upper levels are built from a sample, and their leaves define the shards that Spark distributes.
Each task builds the lower levels from its full shard. Sampling affects load balance only, never
the result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, lit, pmod, xxhash64

from tillbook.llm.arrays import sizes_to_offsets, mix64

SHARD_SIZE = 50_000
SAMPLE_PER_SHARD = 500
MAX_SAMPLE = 4_000_000
LEAF_SIZE = 384
COMPARISONS_AT_ONCE = 1 << 20
BATCHES_ROUTED_AT_ONCE = 50
VANTAGE_TRIALS = 4
# Accept a split only if it leaves at most this fraction of the node's pairwise comparisons.
USEFUL_SPLIT = 0.85


@dataclass(frozen=True)
class BitPartition:
    """A bit mask and the maximum masked distance at which its tree colocates a pair."""

    mask: np.uint64
    reach: int

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        """Return each point's Hamming distance to the vantage point over the masked bits."""
        return np.bitwise_count((points ^ vantage) & self.mask)


@dataclass(frozen=True)
class Ball:
    """The split boundary of a tree node, defined by a vantage point and a radius."""

    part: BitPartition
    vantage: np.uint64
    radius: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the inner and outer branches, which may overlap."""
        distances = self.part.distances(points, self.vantage)
        return distances <= self.radius, distances + self.part.reach > self.radius


def partition_bits(points: np.ndarray, max_distance: int) -> list[BitPartition]:
    """Assign bits to partitions round-robin, most informative first.

    Every close pair is within ``reach`` in some partition: a pair exceeding it in all of them
    would differ in at least ``max_distance + 1`` bits.
    """
    sample = points[:: len(points) // SAMPLE_PER_SHARD + 1].copy()
    bits = np.unpackbits(sample.view(np.uint8), bitorder="little").reshape(-1, 64)
    ranked_bits = np.argsort(
        abs(2.0 * bits.sum(axis=0) - len(sample)), kind="stable"
    ).tolist()
    n_fuzzy, n_exact = divmod(max_distance + 1, 2)
    return [
        BitPartition(
            np.uint64(sum(1 << bit for bit in ranked_bits[i :: n_fuzzy + n_exact])),
            reach,
        )
        for i, reach in enumerate([1] * n_fuzzy + [0] * n_exact)
    ]


def choose_ball(points: np.ndarray, partition: BitPartition) -> Ball | None:
    """Try a few vantage points and return the first split meeting ``USEFUL_SPLIT``, or None."""
    for trial in range(VANTAGE_TRIALS):
        vantage = points[hash((len(points), trial)) % len(points)]
        histogram = np.bincount(partition.distances(points, vantage))
        inner_share = histogram.cumsum() / len(points)
        outer_share = 1 - inner_share + partition.reach * histogram / len(points)
        split_costs = inner_share**2 + outer_share**2
        if split_costs.min() <= USEFUL_SPLIT:
            return Ball(partition, vantage, int(split_costs.argmin()))
    return None


@dataclass(frozen=True)
class Leaf:
    """A leaf of the upper levels that hashes points into groups, with one shard per group pair.

    The minimum of two groups gives a single shard. Leaves too dense to split use more groups.
    """

    first_shard: int
    groups: int

    def shards(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard ID with the points assigned to it."""
        group_ids = mix64(points) % np.uint64(self.groups)
        for shard_id, (a, b) in enumerate(
            combinations(range(self.groups), 2), self.first_shard
        ):
            yield shard_id, points[(group_ids == a) | (group_ids == b)]


@dataclass(frozen=True)
class Fork:
    """An internal node of the upper levels."""

    ball: Ball
    branches: tuple["Fork | Leaf", ...]

    def shards(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the shard IDs in this subtree with the points assigned to each."""
        for branch, mask in zip(self.branches, self.ball.sides(points)):
            if mask.any():
                yield from branch.shards(points[mask])


def _build_upper_levels(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> list[Fork | Leaf]:
    # Once the sample reaches MAX_SAMPLE, increase the shard size instead of the tree size.
    stride = max(shard_size // SAMPLE_PER_SHARD, fingerprints.count() // MAX_SAMPLE + 1)
    shard_size = max(shard_size, (stride - 1) * SAMPLE_PER_SHARD)
    sample_df = fingerprints.filter(pmod(xxhash64("fingerprint"), lit(stride)) == 0)
    sample = np.sort(sample_df.toArrow()["fingerprint"].to_numpy()).view(np.uint64)
    leaf_ids = count()

    def build_tree(points: np.ndarray, partition: BitPartition) -> Fork | Leaf:
        estimated_size = len(points) * stride
        if estimated_size > shard_size and (ball := choose_ball(points, partition)):
            return Fork(
                ball,
                tuple(
                    build_tree(points[mask], partition) for mask in ball.sides(points)
                ),
            )
        return Leaf(
            next(leaf_ids) << 32, max(2, math.ceil(2 * estimated_size / shard_size))
        )

    return [
        build_tree(sample, partition)
        for partition in partition_bits(sample, max_distance)
    ]


def iter_close_pairs(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all close pairs among distinct points in batches. Pairs may repeat."""
    stack = [
        (partition, np.arange(len(points)))
        for partition in partition_bits(points, max_distance)
    ]
    while stack:
        partition, indices = stack.pop()
        node_points = points[indices]
        if len(node_points) > LEAF_SIZE and (
            ball := choose_ball(node_points, partition)
        ):
            stack += [(partition, indices[mask]) for mask in ball.sides(node_points)]
            continue
        batch_size = max(1, COMPARISONS_AT_ONCE // max(len(node_points), 1))
        for start in range(0, len(node_points), batch_size):
            distances = np.bitwise_count(
                node_points[start : start + batch_size, None] ^ node_points[start:]
            )
            a, b = np.divmod(
                np.flatnonzero(distances <= max_distance), len(node_points) - start
            )
            if (is_ordered := a < b).any():
                yield indices[start + a[is_ordered]], indices[start + b[is_ordered]]


def _all_pairs(points: np.ndarray, max_distance: int) -> np.ndarray:
    return np.hstack(
        [np.empty((2, 0), np.intp), *iter_close_pairs(points, max_distance)]
    )


def _spanning_pairs(points: np.ndarray, max_distance: int) -> np.ndarray:
    """Link each point to the lowest-index point in its connected component using union-find."""
    parents = np.arange(len(points))

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while ((parent_ids := parents[nodes]) != nodes).any():
            parents[nodes] = parents[parent_ids]
            nodes = parents[parent_ids]
        return nodes

    for a, b in iter_close_pairs(points, max_distance):
        while len(a):
            a, b = find_roots(a), find_roots(b)
            a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
            np.minimum.at(parents, a, b)
    non_roots = np.flatnonzero(parents != np.arange(len(points)))
    return np.stack([find_roots(non_roots), non_roots])


def _search_shards(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int,
    search_fn: Callable[[np.ndarray, int], np.ndarray],
) -> DataFrame:
    trees = _build_upper_levels(
        fingerprints.select("fingerprint"), max_distance, shard_size
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, BATCHES_ROUTED_AT_ONCE):
            points = np.concatenate(
                [batch[0].to_numpy() for batch in batch_group]
            ).view(np.uint64)
            for assignments in batched(
                (item for tree in trees for item in tree.shards(points)), 1024
            ):
                shard_ids, shard_points = zip(*assignments)
                offsets = sizes_to_offsets(
                    np.array([len(values) for values in shard_points])
                )
                point_lists = pa.ListArray.from_arrays(
                    offsets, np.concatenate(shard_points).view(np.int64)
                )
                yield pa.record_batch(
                    {"shard": pa.array(shard_ids, pa.int64()), "points": point_lists}
                )

    def search_shard(shard: pa.Table) -> pa.Table:
        points = np.unique(shard["points"].combine_chunks().flatten().to_numpy())
        low, high = points[search_fn(points.view(np.uint64), max_distance)]
        return pa.table({"low": low, "high": high})

    sharded_df = fingerprints.select("fingerprint").mapInArrow(
        assign_shards, "shard long, points array<long>"
    )
    return sharded_df.groupBy("shard").applyInArrow(search_shard, "low long, high long")


def close_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return every pair ``low < high`` within ``max_distance`` bits, with its Hamming ``distance``.

    ``fingerprints`` must be materialized, with distinct, non-null values in ``fingerprint``.
    """
    pairs = _search_shards(
        fingerprints, max_distance, shard_size, _all_pairs
    ).distinct()
    return pairs.withColumn("distance", bit_count(col("low").bitwiseXOR(col("high"))))


def spanning_links(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges ``(low, high)`` with the same connected components as ``close_pairs``.

    Each shard emits fewer edges than it has fingerprints, however many of its pairs are close.
    """
    return _search_shards(fingerprints, max_distance, shard_size, _spanning_pairs)
