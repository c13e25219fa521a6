import random
from collections import Counter

import pytest

from tests.compare import assert_same_rows
from tests.llm import corpora
from tillbook.llm import mixing
from tillbook.llm.documents import sanitized_text, word_count

DOCUMENTS_SCHEMA = "doc_id long, source string, size long"
SOURCES = ["", "B", "a", "empty", "hot", "é", "￿", "😀", None]


def make_document_size_rows():
    rng = random.Random(4)
    sources = rng.choices(SOURCES, [3, 1, 8, 1, 30, 6, 2, 9, 12], k=3_000)
    rows = [
        (doc_id, s, rng.randint(0, 90) * (s != "empty"))
        for doc_id, s in enumerate(sources)
    ]
    edge_cases = [
        (None, "a", 40),
        (None, "a", 40),
        (-1, "hot", None),
        (-2, None, 50_000),
        (-3, "B", -4),
    ]
    return rows + rows[:5] + edge_cases


def reference_targets(sizes, weights, total_budget, max_epochs):
    targets, remaining_sources = {}, set(sizes)
    while remaining_sources:
        scale = (total_budget - sum(targets.values())) / sum(
            weights[s] for s in remaining_sources
        )
        capped_sources = {
            s for s in remaining_sources if scale * weights[s] > max_epochs * sizes[s]
        }
        targets |= {
            s: min(scale * weights[s], max_epochs * sizes[s])
            for s in capped_sources or remaining_sources
        }
        remaining_sources -= targets.keys()
    return targets


@pytest.mark.parametrize("share", [0.3, 1.5, 2.5])
def test_samples_each_source_to_exact_budget(unusual_spark, share):
    rows = make_document_size_rows()
    sizes = Counter()
    sampled_sizes = Counter()
    for _, source, size in rows:
        sizes[source] += max(size or 0, 0)
    targets = reference_targets(
        sizes, dict(zip(SOURCES, [5, 2, 1] * 3)), share * sizes.total(), 2
    )

    docs = corpora.with_conflicting_columns(
        unusual_spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    plan = mixing.plan_mix(docs, mixing.cycled_weights([5, 2, 1]), share, 2).collect()
    assert len(plan) == len(rows)
    corpora.assert_conflicting_columns_preserved(plan, ["size", "taken"])
    end_offsets = Counter()
    truncated_counts = Counter()
    for row in sorted(plan, key=lambda row: (row.offset, row.size or 0)):
        size = max(row.size or 0, 0)
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.offset == end_offsets[row.source] and 0 <= row.taken <= 2 * size
        end_offsets[row.source] += size
        sampled_sizes[row.source] += row.taken
        truncated_counts[row.source] += bool(size and row.taken % size)
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert max(truncated_counts.values()) <= 1


def test_sampling_order_depends_only_on_seed(spark):
    docs = spark.createDataFrame(make_document_size_rows(), DOCUMENTS_SCHEMA)
    weights = {"hot": 1, None: 2.5}
    baseline, repartitioned, reseeded = (
        mixing.plan_mix(df, mixing.fixed_weights(weights), 0.2, seed=seed).collect()
        for df, seed in [(docs, 1), (docs.repartition(7), 1), (docs, 2)]
    )
    assert_same_rows(baseline, repartitioned)
    assert {row.source for row in baseline if row.taken} == {"hot", None}
    assert {row.doc_id for row in baseline if row.taken} != {
        row.doc_id for row in reseeded if row.taken
    }


def test_mixed_texts_match_planned_word_counts(spark):
    docs = corpora.create_documents_df(spark, corpora.make_edge_case_rows()).selectExpr(
        "*", "CAST(doc_id AS STRING) AS source"
    )
    docs_with_size = docs.withColumn("size", word_count(sanitized_text()))
    plan_df = docs_with_size.selectExpr(
        "*", "CAST(size * 1.6 AS BIGINT) AS taken", "text AS original"
    )
    mixed = mixing.apply_mix_plan(plan_df).collect()
    assert sum(row.size for row in mixed) == sum(row.taken for row in plan_df.collect())
    for row in mixed:
        assert len(corpora.split_on_whitespace(row.text)) == row.size > 0
        assert row.original.startswith(row.text) and (
            row.epoch == 1 or row.text == row.original
        )


def test_empty_input_returns_empty_plan(spark):
    docs = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    assert mixing.plan_mix(docs, mixing.cycled_weights([1])).collect() == []
