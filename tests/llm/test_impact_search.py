import math
import random

import numpy as np
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.llm import corpora
from tillbook.llm import impact_search

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(rows, queries, k):
    def filter_valid(vector_rows):
        return [
            (vec_id, tuple(v))
            for vec_id, v in vector_rows
            if None not in (vec_id, v) and None not in v
        ]

    for query_id, query in set(filter_valid(queries)):
        candidates = [
            (candidate_id, vector)
            for candidate_id, vector in filter_valid(rows)
            if candidate_id != query_id
        ]
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), candidate_id)
            for candidate_id, vector in candidates
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def generate_vector_rows(count, dim, seed):
    rng = random.Random(seed)
    return [
        (vec_id, [round(rng.gauss(0, 130)) for _ in range(dim)])
        for vec_id in range(count)
    ]


def test_search_matches_brute_force_across_shards_and_blocks(spark):
    rows = generate_vector_rows(4_000, 12, seed=14)
    rows += [(5_000 + i, rows[100][1]) for i in range(2_000)]
    edge_cases = [
        [0] * 12,
        [],
        [5, -7],
        [1] * 40,
        None,
        [1, None],
        [10**13, 0, -(10**13)],
    ]
    edge_cases = [
        *enumerate(edge_cases, 9_000),
        (None, [900] * 12),
        rows[200],
        (300, [-3] * 12),
    ]
    queries = rows[::100] + edge_cases
    df = corpora.with_conflicting_columns(
        spark.createDataFrame(rows + edge_cases, VECTORS_SCHEMA)
    )
    index = impact_search.build_index(
        df.withColumn("shard", lit("x")), shard_values=20_000
    )
    result_df = index.search(
        spark.createDataFrame(queries, VECTORS_SCHEMA), 3, block_values=300
    )
    assert index.count > 2
    assert_same_rows(
        result_df.collect(), brute_force_search(rows + edge_cases, queries, 3)
    )


def test_pruning_reduces_postings_read_and_rescoring(spark):
    rows = generate_vector_rows(3_000, 16, seed=15)
    index = impact_search.build_index(spark.createDataFrame(rows, VECTORS_SCHEMA))
    searcher = impact_search.ShardSearcher(index.shards.toArrow())
    candidates = searcher.possible_members(np.array(rows[0][1]), np.arange(1, 3_000), 3)
    assert {vec_id for _, _, vec_id, _ in brute_force_search(rows, rows[:1], 3)} <= set(
        candidates
    )
    assert len(candidates) < 300 and searcher.postings_read < 0.8 * len(
        searcher.postings
    )


def test_handles_fewer_than_k_candidates_and_score_overflow(spark):
    df = spark.createDataFrame([(1, [2**40]), (2, [2**40]), (3, [-1])], VECTORS_SCHEMA)
    result_df = impact_search.build_index(df).search(df.filter("vec_id = 1"), 10)
    assert sorted(result_df.collect()) == [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**40))]


def test_handles_empty_index_queries_and_vectors(spark):
    df = spark.createDataFrame([(1, []), (2, [])], VECTORS_SCHEMA)
    assert impact_search.build_index(df.limit(0)).search(df, 3).collect() == []
    index = impact_search.build_index(df)
    assert index.search(df.limit(0), 3).collect() == []
    assert sorted(index.search(df, 3).collect()) == [(1, 1, 2, 0), (2, 1, 1, 0)]


def test_fixed_point_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [math.nan], [-math.inf], [1.0, None], None]
    df = spark.createDataFrame([(vector,) for vector in vectors], "x array<float>")
    result = df.select(impact_search.to_fixed_point(col("x"), 1024)).collect()
    assert [row[0] for row in result] == [[512, -1], None, None, None, None]
