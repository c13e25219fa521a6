"""Exact top-k inner product search using an impact-ordered index and score-at-a-time traversal.

Rows are hash-partitioned into shards. Within a shard, each dimension's postings are grouped into
segments by quantised value. A query adds whole segments to its score accumulators in descending
order of impact (Anh and Moffat, 2006). The contribution of the remaining segments and the
quantisation error are both bounded, so the search can terminate early once all but a few rows are
provably outside the top k. The remaining candidates are rescored exactly.

Queries are partitioned into blocks, and each task searches one shard for one block, so neither side
is broadcast or has to fit in memory.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.arrays import sizes_to_offsets, concat_ranges
from tillbook.operators.ranking import top_k
from tillbook.sources.scratch import materialize, new_scratch_path

SHARD_VALUES = 1 << 19
BLOCK_VALUES = 1 << 18
# Keep files small: each shard is one large row, and readers load many rows of a file per batch.
SHARDS_PER_FILE = 4
QUANTIZATION_LEVELS = 63
# Fractions of a query's segments after which to check for early termination.
EARLY_TERMINATION_POINTS = (0.5, 0.7, 0.8, 0.87, 0.92, 0.96, 1.0)
RESCORED_PER_RESULT = 64
SHARD_SCHEMA = (
    "shard long, ids array<long>, values array<long>, step double, "
    "dimensions array<int>, levels array<int>, sizes array<int>, postings array<int>"
)
MATCHES_SCHEMA = "query_id long, query_hash long, vec_id long, score long"
_INT64_INFO = np.iinfo(np.int64)


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Convert each component x to ``floor(scale * x)``; null if any is null, infinite or NaN."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed_df.filter(isnotnull("vec_id") & forall("vector", isnotnull))


def _plan_partitions(
    vectors: DataFrame, values_per_partition: int
) -> tuple[int, Column]:
    """Return the number of partitions needed and an expression for each row's partition id."""
    total_values = vectors.agg(F.sum(size("vector") + 1)).first()[0] or 0
    num_partitions = total_values // values_per_partition + 1
    return num_partitions, pmod(xxhash64("vec_id", "vector"), lit(num_partitions))


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack the vectors as matrix rows, right-padding shorter ones with zeros."""
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), max(lengths.max(), min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _index_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    values = _to_padded_matrix(rows["vector"])
    step = max(1.0, abs(values.astype(float)).max(initial=0) / QUANTIZATION_LEVELS)
    levels = np.rint(values / step).astype(np.int64)
    postings, dimensions = np.nonzero(levels)
    segment_keys = (
        dimensions * (2 * QUANTIZATION_LEVELS + 1)
        + levels[postings, dimensions]
        + QUANTIZATION_LEVELS
    )
    segments, sizes = np.unique(segment_keys, return_counts=True)
    index_columns = {
        "dimensions": segments // (2 * QUANTIZATION_LEVELS + 1),
        "levels": segments % (2 * QUANTIZATION_LEVELS + 1) - QUANTIZATION_LEVELS,
        "sizes": sizes,
        "postings": postings[np.argsort(segment_keys, kind="stable")],
    }
    shard_columns = {"shard": rows["shard"][:1], "ids": [rows["vec_id"].to_numpy()]}
    shard_columns |= {"values": [values.ravel()], "step": [step]}
    return pa.table(
        shard_columns
        | {name: [column.astype(np.int32)] for name, column in index_columns.items()}
    )


class ShardSearcher:
    """Searches a single stored shard whose rows are sorted by id."""

    def __init__(self, shard: pa.Table):
        def read_array(name: str) -> np.ndarray:
            return shard[name][0].values.to_numpy().astype(np.int64)

        self.ids = read_array("ids")
        self.step = shard["step"][0].as_py()
        self.values = read_array("values").reshape(len(self.ids), -1)
        self.dimensions = read_array("dimensions")
        self.levels = read_array("levels")
        self.sizes = read_array("sizes")
        self.postings = read_array("postings")
        self.starts = sizes_to_offsets(self.sizes)[:-1]
        self.postings_read = 0

    def possible_members(
        self, query: np.ndarray, eligible_rows: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the ``eligible_rows`` that the score bounds cannot prune from the top ``k``."""
        if len(eligible_rows) <= k:
            return eligible_rows
        weights = query * self.step
        impacts = weights[self.dimensions] * self.levels
        order = np.argsort(-abs(impacts))[: np.count_nonzero(impacts)]
        # Quantisation error is at most half of this in either direction; epsilon covers rounding.
        error_range = abs(weights).sum() * (1 + 1e-6)
        scores, num_processed = np.zeros(len(self.ids)), 0
        for fraction in EARLY_TERMINATION_POINTS:
            segments = order[num_processed : math.ceil(fraction * len(order))]
            num_processed += len(segments)
            sizes = self.sizes[segments]
            rows = self.postings.take(concat_ranges(self.starts[segments], sizes))
            scores += np.bincount(
                rows, np.repeat(impacts[segments], sizes), len(scores)
            )
            self.postings_read += len(rows)

            # A row is in at most one segment per dimension, which bounds its remaining score change.
            max_gain, max_loss = np.zeros((2, len(query)))
            np.maximum.at(
                max_gain,
                self.dimensions[order[num_processed:]],
                impacts[order[num_processed:]],
            )
            np.maximum.at(
                max_loss,
                self.dimensions[order[num_processed:]],
                -impacts[order[num_processed:]],
            )
            kth_lower_bound = (
                np.partition(scores[eligible_rows], -k)[-k]
                - max_loss.sum()
                - error_range / 2
            )
            candidates = eligible_rows[
                scores[eligible_rows] + max_gain.sum() + error_range / 2
                >= kth_lower_bound
            ]
            if len(candidates) <= RESCORED_PER_RESULT * k:
                break
        return candidates

    def best(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the shard's top ``k`` rows, excluding ``query_id``."""
        candidates = self.possible_members(
            query, np.flatnonzero(self.ids != query_id), k
        )
        may_overflow = (
            abs(query.astype(float)).sum() * self.step * QUANTIZATION_LEVELS
            > _INT64_INFO.max / 2
        )
        exact_scores = (
            self.values[candidates].astype(object if may_overflow else np.int64) @ query
        )
        scores = np.clip(exact_scores, -_INT64_INFO.max, _INT64_INFO.max).astype(
            np.int64
        )
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[top_indices]], scores[top_indices]


@dataclass(frozen=True)
class ImpactIndex:
    """A persisted index table with one row per non-empty shard, plus the total shard count."""

    shards: DataFrame
    count: int

    def search(
        self, queries: DataFrame, k: int, block_values: int = BLOCK_VALUES
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` rows.

        Queries have the same ``vec_id`` and ``vector`` columns as the indexed rows; invalid queries
        are dropped. Rows with the query's id are excluded, and ties are broken by ascending id. If
        there are fewer than ``k`` candidates, all are returned. Identical queries are deduplicated,
        while different vectors with the same id are ranked separately. Scores are clamped to the
        bigint range.
        """
        queries = materialize(_filter_valid_vectors(queries).distinct())
        num_blocks, block_id = _plan_partitions(queries, block_values)

        def search_tile(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            results = [np.empty((4, 0), np.int64)]
            if shard.num_rows and query_block.num_rows:
                searcher = ShardSearcher(shard)
                width = searcher.values.shape[1]
                query_keys = zip(
                    query_block["vec_id"].to_numpy(),
                    query_block["query_hash"].to_numpy(),
                )
                for key, query in zip(
                    query_keys,
                    _to_padded_matrix(query_block["vector"], width)[:, :width],
                ):
                    results.append(
                        np.broadcast_arrays(*key, *searcher.best(key[0], query, k))
                    )
            return pa.table(
                list(np.hstack(results)), ["query_id", "query_hash", "vec_id", "score"]
            )

        def explode_partition_ids(num_partitions: int) -> Column:
            return explode(
                sequence(lit(0).cast("long"), lit(num_partitions - 1).cast("long"))
            )

        shards_df = self.shards.withColumn("block", explode_partition_ids(num_blocks))
        query_blocks_df = queries.withColumns(
            {"block": block_id, "query_hash": xxhash64("vector")}
        )
        query_blocks_df = query_blocks_df.withColumn(
            "shard", explode_partition_ids(self.count)
        )
        tiles = shards_df.groupBy("shard", "block").cogroup(
            query_blocks_df.groupBy("shard", "block")
        )
        matches_df = tiles.applyInArrow(search_tile, MATCHES_SCHEMA)
        ranked_df = top_k(
            matches_df, k, [desc("score"), "vec_id"], ["query_id", "query_hash"]
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")


def build_index(vectors: DataFrame, shard_values: int = SHARD_VALUES) -> ImpactIndex:
    """Build an index from a DataFrame of ``vec_id`` and ``vector`` (an integer array).

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are
    zero-padded. Duplicate rows are indexed once per occurrence, and other columns are ignored.
    Empty input produces an index that returns no matches.
    """
    valid_df = _filter_valid_vectors(vectors)
    num_shards, shard_id = _plan_partitions(valid_df, shard_values)
    shards_df = (
        valid_df.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(_index_shard, SHARD_SCHEMA)
    )
    path = new_scratch_path(vectors.sparkSession, "index")
    shards_df.write.option("maxRecordsPerFile", SHARDS_PER_FILE).parquet(path)
    return ImpactIndex(
        vectors.sparkSession.read.schema(SHARD_SCHEMA).parquet(path), num_shards
    )
