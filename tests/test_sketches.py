"""Test that approximate and randomized reports stay within their documented error bounds."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, run_sql
from tillbook.jobs import dashboard
from tillbook.operators import orders, rfm, segments, sketches
from tillbook.plans import estimates, sql
from tillbook.plans.common import load_clean_lines
from tillbook.sources import synthetic, tables
from tillbook.sources.exports import read_export
from tillbook.sources.scratch import materialize


@pytest.fixture(params=["large", "awkward"])
def shop(request, data_root, awkward_shop):
    return awkward_shop if request.param == "awkward" else str(data_root / "sf0.1")


def assert_approx_quintiles(sorted_values, scores):
    """Assert that scores are non-decreasing and quintile boundaries are within 1% rank error."""
    sorted_values = list(sorted_values)
    scores = np.array(scores)
    assert (np.diff(scores) >= 0).all()
    for score in range(1, 5):
        upper_rank = int((scores <= score).sum())
        lower_rank = sorted_values.index(sorted_values[upper_rank - 1])
        assert lower_rank <= len(sorted_values) * (score / 5 + 0.01) + 1
        assert upper_rank >= len(sorted_values) * (score / 5 - 0.01) - 1


def assert_scores_are_close(scored_df):
    pdf = scored_df.toPandas().sort_values("recency")
    assert_approx_quintiles(pdf["recency"], 6 - pdf["r_score"])
    pdf = pdf.sort_values(["frequency", "customer_id"])
    assert_approx_quintiles(pdf["customer_id"], pdf["f_score"])
    pdf = pdf.sort_values("monetary")
    assert_approx_quintiles(pdf["monetary"], pdf["m_score"])
    threshold = pdf["monetary"][pdf["m_score"] < 5].max()
    assert ((pdf["is_top_20"] == "High-Value") == (pdf["monetary"] >= threshold)).all()


def test_approx_scores_are_within_tolerance(spark, shop):
    assert_scores_are_close(estimates.approx_rfm_scores(spark, shop))


def test_approx_scores_distinguish_large_consecutive_ids(spark):
    customers = spark.range(2**62, 2**62 + 30_000).selectExpr(
        "id AS customer_id",
        "1 + id % 7 AS recency",
        "1L AS frequency",
        "id % 999 AS monetary",
    )
    assert_scores_are_close(sketches.with_approx_scores(customers))


def test_distinct_counts_from_stored_sketches_are_within_tolerance(spark, shop):
    _, expected = run_sql(
        f"""SELECT {sql.MONTH} AS month, country, sum(sales)::DOUBLE,
                count(DISTINCT invoice_no), count(DISTINCT customer_id)
            FROM ({sql.DATED_CLEAN_LINES}) WHERE country IS NOT NULL GROUP BY CUBE (month, country)""",
        shop,
    )
    actual = {
        row[:2]: row for row in estimates.approx_distinct_rollup(spark, shop).collect()
    }
    assert_same_rows(
        [row[:3] for row in actual.values()], [row[:3] for row in expected]
    )
    for row in expected:
        assert actual[row[:2]][3:] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_approx_profile_is_within_tolerance(spark, shop):
    profile = estimates.approx_raw_profile(spark, shop).collect()
    assert [row.column_name for row in profile] == tables.invoice_lines(
        spark, shop
    ).columns
    for column, null_count, distinct_count, *quartiles in profile:
        counts_sql = f"SELECT count(*) - count({column}), count(DISTINCT {column}) FROM invoice_lines"
        ((exact_null_count, exact_distinct_count),) = run_sql(counts_sql, shop)[1]
        assert null_count == exact_null_count
        assert distinct_count == pytest.approx(exact_distinct_count, rel=0.05, abs=2)
        if column not in ("quantity", "unit_price"):
            assert quartiles == [None] * 3
            continue
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            rank_exprs = (
                f"avg(({column} < {estimate})::INT), avg(({column} <= {estimate})::INT)"
            )
            ((lower_rank, upper_rank),) = run_sql(
                f"SELECT {rank_exprs} FROM invoice_lines", shop
            )[1]
            assert lower_rank - 0.01 <= quantile <= upper_rank + 0.01


def assert_best_sellers_are_found(lines):
    exact = dict(
        lines.dropna(subset="stock_code")
        .groupBy("stock_code")
        .sum("quantity")
        .collect()
    )
    error_bound = sum(exact.values()) / 1000
    heavy_hitters = dict(sketches.find_heavy_hitters(lines).collect())
    assert heavy_hitters and {
        code for code in exact if exact[code] >= 2 * error_bound
    } <= set(heavy_hitters)
    for code, units in heavy_hitters.items():
        assert exact[code] >= error_bound and abs(units - exact[code]) <= error_bound


def test_finds_heavy_hitters(spark, shop):
    assert_best_sellers_are_found(load_clean_lines(spark, shop))


@pytest.mark.parametrize(
    "is_heavy", ["id < 401", "id % 499 = 0"], ids=["first", "thinly spread"]
)
def test_finds_heavy_hitters_in_long_tailed_data(spark, is_heavy):
    lines = spark.range(0, 200_000, numPartitions=2)
    stock_code_expr = f"IF({is_heavy}, 'heavy', string(id DIV 4)) AS stock_code"
    assert_best_sellers_are_found(lines.selectExpr(stock_code_expr, "1L AS quantity"))


def test_bootstrap_intervals_achieve_nominal_coverage(spark):
    # Synthetic orders: 150 in each of 200 months, exponentially distributed with mean 50.
    lines = spark.range(30_000).selectExpr(
        "string(id) AS invoice_no",
        "TIMESTAMP_NTZ '2000-01-15' + make_ym_interval(0, int(id % 200)) AS invoice_date",
        "CAST(-50 * ln((pmod(hash(id), 99999) + 1) / 1e5) AS DECIMAL(12, 4)) AS sales",
    )
    pdf = orders.bootstrap_confidence_intervals(lines).toPandas()
    assert set(pdf["orders"]) == {150}
    assert pdf["average_order_value"].between(pdf["low"], pdf["high"]).all()
    assert ((pdf["low"] < 50) & (pdf["high"] > 50)).mean() == pytest.approx(
        0.95, abs=0.04
    )
    normal_ci_width = 2 * 1.96 * 50 / math.sqrt(150)
    assert (pdf["high"] - pdf["low"]).mean() == pytest.approx(normal_ci_width, rel=0.05)


def test_low_volume_month_has_interval_only_if_order_values_vary(spark):
    lines = spark.range(6).selectExpr(
        "string(id) AS invoice_no",
        "TIMESTAMP_NTZ '2000-01-15' + make_ym_interval(0, int(id DIV 5)) AS invoice_date",
        "CAST(10 + id AS DECIMAL(12, 4)) AS sales",
    )
    multi_order, single_order = sorted(
        orders.bootstrap_confidence_intervals(lines).collect()
    )
    assert multi_order.low < 12 < multi_order.high and (
        single_order.low,
        single_order.high,
    ) == (None, None)


def test_bootstrap_intervals_use_all_orders_and_ignore_row_order(spark, awkward_shop):
    lines = load_clean_lines(spark, awkward_shop)
    actual = orders.bootstrap_confidence_intervals(lines).collect()
    expected = (
        orders.compute_value_percentiles(lines)
        .select("month", "orders", "mean")
        .collect()
    )
    assert_same_rows([row[:3] for row in actual], expected)
    assert_same_rows(
        orders.bootstrap_confidence_intervals(lines.repartition(5)).collect(), actual
    )


def test_sample_is_stratified_unbiased_and_complete(spark, data_root, tmp_path):
    lines = load_clean_lines(spark, str(data_root / "sf0.1"))
    sample = dashboard.export_sample(lines, str(tmp_path)).toPandas()
    population = rfm.build_labelled_customers(lines).toPandas()
    population["weight"] = population["customer_id"].map(
        sample.set_index("customer_id")["weight"]
    )
    for _, stratum in population.groupby(list(rfm.LABELS)):
        stratum_sample = stratum.dropna(subset="weight")
        assert len(stratum_sample) == math.ceil(len(stratum) / 10)
        assert stratum_sample["weight"].sum() == pytest.approx(len(stratum))
        for column in ("customer_id", "monetary") if len(stratum_sample) >= 400 else ():
            assert (
                0.4
                < (
                    stratum_sample[column] <= stratum[column].astype(float).median()
                ).mean()
                < 0.6
            )
    exported_df = read_export(
        spark, str(tmp_path), dashboard.SAMPLE_LINE_EXPORT, lines.schema
    )
    sales_by_customer = dict(exported_df.groupBy("customer_id").sum("sales").collect())
    assert sales_by_customer == dict(zip(sample["customer_id"], sample["sales"]))


def test_sample_depends_on_seed_not_row_order(spark, awkward_shop):
    customers = materialize(
        rfm.build_labelled_customers(load_clean_lines(spark, awkward_shop))
    )
    sample = sorted(segments.sample_customers(customers).collect())
    assert (
        sorted(segments.sample_customers(customers.repartition(5)).collect()) == sample
    )
    assert sorted(segments.sample_customers(customers, seed=1).collect()) != sample


def test_synthetic_lines_are_uniform_and_independent(spark):
    pdf = synthetic.generate_synthetic_lines(spark, 50_000).toPandas()
    samples = {
        "quantity": (pdf["quantity"], range(-5, 20)),
        "invoice": ((pdf["invoice_no"] - 536000) // 100, range(10)),
        "price": ((pdf["unit_price"] - 1) // 4.9, range(10)),
        "customer": (
            pdf["customer_id"].fillna(0),
            [c or 0 for c in synthetic.CUSTOMER_IDS],
        ),
    }
    for values, choices in samples.values():
        counts, expected = Counter(values), len(pdf) / len(choices)
        assert set(counts) == set(choices)
        assert max(abs(count - expected) for count in counts.values()) < 5 * math.sqrt(
            expected
        )
    correlations = pd.DataFrame(
        {name: values for name, (values, _) in samples.items()}
    ).corr()
    assert np.abs(correlations.to_numpy() - np.eye(4)).max() < 0.02


def test_synthetic_lines_depend_on_seed_not_parallelism(spark):
    low_parallelism_spark = spark.newSession()
    low_parallelism_spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    rows = synthetic.generate_synthetic_lines(spark, 500).collect()
    assert (
        synthetic.generate_synthetic_lines(low_parallelism_spark, 500).collect() == rows
    )
    assert synthetic.generate_synthetic_lines(spark, 500, seed=1).collect() != rows


def test_timestamp_spine_includes_endpoints_at_any_length(spark):
    assert synthetic.build_timestamp_spine(spark, 1).collect() == [
        (0, datetime(2024, 1, 1))
    ]
    last_row_df = synthetic.build_timestamp_spine(spark, 1_000_003).where(
        "row_id = 1000002"
    )
    assert last_row_df.first().invoice_date == datetime(2024, 12, 31)
