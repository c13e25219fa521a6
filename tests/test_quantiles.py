import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tillbook.operators import quantiles, rfm
from tillbook.sources.scratch import materialize

PERCENTILES = (0, 1, 25, 50, 80, 99, 100)


def reference_quantiles(rows):
    groups = defaultdict(list)
    for row in rows:
        if row["x"] is not None:
            groups[row["shape"]].append(row["x"])
    for shape, values in groups.items():
        values.sort()
        for percentile in PERCENTILES:
            position = Fraction((len(values) - 1) * percentile, 100)
            low = values[math.floor(position)]
            high = values[math.ceil(position)]
            yield shape, percentile, low, high, float(
                low + (high - low) * (position % 1)
            )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    distributions = {
        "uniform": [rng.randrange(-(10**9), 10**9) for _ in range(30_000)],
        "sorted": list(range(12_345)),
        "one hot value": [
            rng.choice([5, 5, rng.randrange(10_000)]) for _ in range(20_000)
        ],
        "closer than doubles": [2**62 + rng.randrange(3_000) for _ in range(11_000)],
        "constant": [7] * 500,
        "extremes": [-(2**63), 2**63 - 1],
        "only nulls": [None] * 3,
        "some nulls": [None, 10, 20, None, 30, 40],
        **{
            f"{n} rows": rng.sample(range(1_000), n)
            for n in (1, 2, 49, 50, 51, 99, 100, 101)
        },
    }
    return [
        {"shape": shape, "x": x}
        for shape, values in distributions.items()
        for x in values
    ]


def compute_quantiles(session, rows, origin=0.0):
    df = materialize(session.createDataFrame(pa.Table.from_pylist(rows)))
    measure = quantiles.Measure("x", origin=origin)
    result_df = quantiles.compute_order_statistics(
        df, [measure], PERCENTILES, ["shape"]
    )
    return result_df.select("shape", "percentile", "low", "high", "edge").collect()


@pytest.mark.parametrize("resolution", [0, 1, 16, quantiles.RESOLUTION])
def test_quantiles_are_exact_at_any_bucket_resolution(
    spark, rows, resolution, monkeypatch
):
    monkeypatch.setattr(quantiles, "RESOLUTION", resolution)
    assert_same_rows(compute_quantiles(spark, rows), reference_quantiles(rows))


@pytest.mark.parametrize("origin", [-7.5, 2.0**62])
def test_quantiles_are_independent_of_origin(spark, rows, origin):
    assert_same_rows(compute_quantiles(spark, rows, origin), reference_quantiles(rows))


def test_quantiles_are_exact_with_range_partitioned_sort(
    spread_spark, rows, monkeypatch
):
    monkeypatch.setattr(quantiles, "MAX_SORTED_BYTES", 0)
    assert_same_rows(compute_quantiles(spread_spark, rows), reference_quantiles(rows))


@pytest.mark.parametrize("lowest", [0, 126, 5_000])
def test_breaks_ties_within_and_across_buckets(spark, lowest):
    rng = random.Random(lowest)
    pairs = [
        (lowest + rng.randrange(4), rng.randrange(-(2**63), 2**63)) for _ in range(501)
    ]
    df = materialize(spark.createDataFrame(pairs, "x long, id long"))
    result_df = quantiles.compute_order_statistics(
        df, [quantiles.Measure("x", "id")], PERCENTILES
    )
    expected = [
        (percentile, *sorted(pairs)[5 * percentile]) for percentile in PERCENTILES
    ]
    assert sorted(result_df.select("percentile", "low", "tie").collect()) == expected


@pytest.mark.parametrize("size", [7, 64, 25_003])
def test_scores_and_labels_match_pandas(spark, size):
    rng = np.random.default_rng(size)
    pdf = pd.DataFrame(
        {
            "customer_id": np.sort(rng.choice(10 * size, size, replace=False)) - size,
            "recency": rng.integers(1, 400, size),
            "frequency": rng.geometric(0.5, size),
            "monetary": rng.integers(1, 10**6, size),
        }
    )
    scored_df = rfm.with_scores(materialize(spark.createDataFrame(pdf)))
    actual = scored_df.orderBy("customer_id").toPandas()

    def to_quintiles(values):
        return (pd.qcut(values, 5, labels=False) + 1).tolist()

    assert (6 - actual["r_score"]).tolist() == to_quintiles(pdf["recency"])
    assert actual["f_score"].tolist() == to_quintiles(
        pdf["frequency"].argsort(kind="stable").argsort()
    )
    assert actual["m_score"].tolist() == to_quintiles(pdf["monetary"])
    is_high_value = pdf["monetary"] >= np.percentile(pdf["monetary"], 80)
    assert (actual["is_top_20"] == "High-Value").tolist() == is_high_value.tolist()


def make_scoring(spark, spends, **options):
    rows = [
        (customer_id, customer_id, 1, spend)
        for customer_id, spend in enumerate(spends, 1)
    ]
    schema = "customer_id long, recency long, frequency long, monetary long"
    return rfm.RfmScorer(materialize(spark.createDataFrame(rows, schema)), **options)


def collect_score_column(scorer, column):
    return [row[column] for row in scorer.scores().orderBy("customer_id").collect()]


def test_customer_on_top_quintile_boundary_is_high_value_but_scores_four(spark):
    scorer = make_scoring(spark, [10, 20, 30, 40, 50, 60])
    assert collect_score_column(scorer, "m_score") == [1, 1, 2, 3, 4, 5]
    assert (
        collect_score_column(scorer, "is_top_20")
        == ["Standard"] * 4 + ["High-Value"] * 2
    )
    assert scorer.coinciding_edges() == []


def test_ties_share_a_score_and_duplicate_bin_edges_are_reported(spark):
    scorer = make_scoring(spark, [1, 1, 1, 1, 2])
    assert collect_score_column(scorer, "m_score") == [1, 1, 1, 1, 5]
    assert collect_score_column(scorer, "f_score") == [1, 2, 3, 4, 5]
    assert scorer.coinciding_edges() == ["monetary"]


def test_scores_single_customer(spark):
    scorer = make_scoring(spark, [9])
    assert scorer.scores().select(*rfm.SCORES, "is_top_20").first() == (
        5,
        1,
        1,
        "High-Value",
    )
    assert scorer.coinciding_edges() == ["recency", "frequency", "monetary"]


def test_supports_custom_bins_and_thresholds(spark):
    scorer = make_scoring(spark, range(8), bins=4, percentile=55)
    assert collect_score_column(scorer, "m_score") == [1, 1, 2, 2, 3, 3, 4, 4]
    assert collect_score_column(scorer, "is_top_20").count("High-Value") == 4
    with pytest.raises(ValueError, match="divide 100"):
        rfm.score_percentiles(3)


def test_float_monetary_column_preserves_frequency_order(spark):
    rows = [
        (customer_id, customer_id, 1, customer_id / 3) for customer_id in range(1, 11)
    ]
    schema = "customer_id long, recency long, frequency long, monetary double"
    scorer = rfm.RfmScorer(materialize(spark.createDataFrame(rows, schema)))
    assert (
        collect_score_column(scorer, "f_score")
        == collect_score_column(scorer, "m_score")
        == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    )
