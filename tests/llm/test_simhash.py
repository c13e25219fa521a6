import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_same_rows
from tests.llm import corpora
from tillbook.llm import simhash, vantage_trees
from tillbook.sources.scratch import materialize


def reference_fingerprint(text):
    lowercased = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = corpora.split_on_whitespace(lowercased)
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_pairs(points, max_distance):
    a, b = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )
    return set(zip(a.tolist(), b.tolist()))


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def make_edge_case_points():
    """Build random points with neighbours at Hamming distances 1-7, a chain and a dense cluster."""
    rng = random.Random(1)

    def flip_random_bits(point, n_bits, bit_width=64):
        return point ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    points = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(1_500))]
    points += [flip_random_bits(point, 1 + i % 7) for i, point in enumerate(points)]
    for _ in range(60):
        points.append(flip_random_bits(points[-1], 4))
    points += [
        flip_random_bits(points[5], rng.randint(1, 6), bit_width=12)
        for _ in range(1_200)
    ]
    return np.unique(np.array(points, np.uint64).view(np.int64)).view(np.uint64)


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_vp_tree_pairs_match_brute_force(distance, monkeypatch):
    monkeypatch.setattr(vantage_trees, "LEAF_SIZE", 24)
    monkeypatch.setattr(vantage_trees, "COMPARISONS_AT_ONCE", 400)
    points = make_edge_case_points()
    actual = {
        p
        for a, b in vantage_trees.iter_close_pairs(points, distance)
        for p in zip(a, b)
    }
    assert actual == brute_force_pairs(points, distance)


def test_finds_all_pairs_across_shard_boundaries(spark):
    points = make_edge_case_points()
    signed_points = points.view(np.int64).tolist()
    expected = {
        (signed_points[a], signed_points[b]) for a, b in brute_force_pairs(points, 4)
    }
    df = materialize(
        spark.createDataFrame([(p,) for p in signed_points], "fingerprint long")
    )
    pairs = vantage_trees.close_pairs(df, 4, shard_size=300).toArrow().to_pydict()
    assert sorted(zip(pairs["low"], pairs["high"])) == sorted(expected)
    edges = vantage_trees.spanning_links(df, 4, shard_size=300).collect()
    assert reference_components(signed_points, edges) == reference_components(
        signed_points, expected
    )
    assert len(edges) < len(expected) / 3

    trees = vantage_trees._build_upper_levels(df, 4, 300)
    assert (
        max(len(members) for tree in trees for _, members in tree.shards(points)) <= 360
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    original = corpora.generate_text(rng, 900).split()
    variants = [
        [*original[:i], "edited", *original[i + 1 :]] for i in range(0, 900, 30)
    ]
    texts = [" ".join(words) for words in [*variants, *[original] * 40]]
    texts += [corpora.generate_text(rng, 80) for _ in range(30)] + [
        "A b C",
        "a\tB c ",
        "ONE",
    ]
    return corpora.make_edge_case_rows() + list(enumerate(texts, 100))


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    groups = reference_components(range(len(rows)), brute_force_pairs(fingerprints, 4))
    return [
        (
            doc_id,
            fingerprint,
            min({rows[j][0] for j in groups[i]} - {None}, default=None),
            groups[i],
        )
        for i, ((doc_id, _), fingerprint) in enumerate(
            zip(rows, fingerprints.view(np.int64).tolist())
        )
    ]


def test_near_duplicate_groups_match_brute_force(unusual_spark, rows, expected):
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(unusual_spark, rows)
    )
    assert_same_rows(
        simhash.near_duplicate_groups(docs).collect(), [row[:3] for row in expected]
    )
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component, _ in expected
                if component == 100
            }
        )
        > 5
    )


def test_deduplication_keeps_one_row_per_group(spark, rows, expected):
    docs = corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows))
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    deduped_rows = deduped_df.collect()
    corpora.assert_conflicting_columns_preserved(deduped_rows, [])
    min_id_by_group = {group: (component,) for _, _, component, group in expected}
    assert_same_rows([(row.doc_id,) for row in deduped_rows], min_id_by_group.values())


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.near_duplicate_groups(corpora.create_documents_df(spark, [])).collect()
        == []
    )
