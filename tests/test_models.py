"""Test that models beat their baselines on held-out data, with no leakage into training."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests import shops
from tests.compare import assert_same_rows, run_sql
from tests.shops import make_line
from tillbook.models import (
    clusters,
    forecast,
    lifetime,
    likelihood,
    outlook,
    promotions,
    recommendations,
)
from tillbook.operators import rfm
from tillbook.operators.joins import collect_literal
from tillbook.plans import sql
from tillbook.plans.common import load_clean_lines
from tillbook.sources.scratch import materialize

CUTOFF_CTE = f"""
WITH sold AS (
    SELECT *, max(invoice_date) OVER () - INTERVAL 180 DAY AS cutoff FROM ({sql.DATED_CLEAN_LINES}))"""


@pytest.fixture(scope="module")
def medium(data_root):
    return str(data_root / "sf0.01")


def with_altered_future(lines_df, days):
    """Overwrite the customer ID and sales in the last ``days`` days to detect data leakage."""
    is_holdout = col("invoice_date") > collect_literal(
        lines_df, F.max("invoice_date")
    ) - timedelta(days=days)
    return lines_df.withColumns(
        {
            "customer_id": when(is_holdout, 1).otherwise(col("customer_id")),
            "sales": when(is_holdout, 1_000).otherwise(col("sales")),
        }
    )


def test_churn_model(spark, medium, tmp_path):
    lines_df = load_clean_lines(spark, medium)
    backtest = outlook.predict_churn(lines_df, str(tmp_path))
    _, outcomes = run_sql(
        f"""{CUTOFF_CTE} SELECT customer_id, bool_and(invoice_date <= cutoff)::INT FROM sold
        GROUP BY 1
        HAVING bool_or(invoice_date <= cutoff AND invoice_date > cutoff - INTERVAL 180 DAY)""",
        medium,
    )
    assert_same_rows(backtest.rows.drop("probability").collect(), outcomes)

    pdf = backtest.rows.toPandas()
    churned_scores, retained_scores = (
        pdf["probability"][pdf["churned"] == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(churned_scores[:, None] - retained_scores).mean() + 1) / 2
    assert backtest.quality["model_auc"] == pytest.approx(auc)
    assert auc > backtest.quality["silence_auc"] + 0.03
    assert (
        spark.read.parquet(f"{tmp_path}/churn_quality").first().asDict()
        == backtest.quality
    )

    current_features_df = outlook.build_customer_features(lines_df).where(
        "vantage = 0 AND silent_days < 180"
    )
    rescored_df = PipelineModel.load(f"{tmp_path}/churn_model").transform(
        current_features_df
    )
    stored_df = spark.read.parquet(f"{tmp_path}/churn_scores")
    assert_same_rows(
        rescored_df.select("customer_id", "prediction").collect(), stored_df.collect()
    )

    altered_backtest = outlook.predict_churn(
        with_altered_future(lines_df, 180), f"{tmp_path}/blind"
    )
    assert_same_rows(
        altered_backtest.rows.drop("churned").collect(),
        backtest.rows.drop("churned").collect(),
    )


def test_spend_model(spark, medium, tmp_path):
    lines_df = load_clean_lines(spark, medium)
    backtest = outlook.predict_spend(lines_df, str(tmp_path))
    _, outcomes = run_sql(
        f"""{CUTOFF_CTE} SELECT customer_id, sum(sales) FILTER (invoice_date <= cutoff) AS past,
        sum(sales) - past FROM sold GROUP BY 1 HAVING past > 0""",
        medium,
    )
    assert_same_rows(backtest.rows.drop("predicted_sales").collect(), outcomes)
    metrics = backtest.quality
    assert metrics["model_error"] < 0.85 * min(
        metrics["constant_error"], metrics["repeat_error"]
    )
    assert 2 / 3 < metrics["expected_total"] / metrics["actual_total"] < 3 / 2
    stored_df = spark.read.parquet(f"{tmp_path}/spend_predictions")
    assert stored_df.where("expected_sales >= 0").count() > len(outcomes)

    altered_backtest = outlook.predict_spend(
        with_altered_future(lines_df, 180), f"{tmp_path}/blind"
    )
    assert_same_rows(
        *[
            result.rows.drop("actual_sales").collect()
            for result in (altered_backtest, backtest)
        ]
    )


@pytest.mark.parametrize("days", [(200, 400), (0, 200, 400), (0, 100, 200, 400)])
def test_models_predict_with_short_history(spark, tmp_path, days):
    lines_df = shops.create_cleaned_lines_df(spark, [make_line(1, day) for day in days])
    assert (
        0
        <= outlook.predict_churn(lines_df, str(tmp_path)).rows.first().probability
        <= 1
    )
    assert (
        0
        <= outlook.predict_spend(lines_df, str(tmp_path)).rows.first().predicted_sales
        < 100
    )


def test_clusters(spark, medium, tmp_path):
    rfm_df = rfm.compute_customer_rfm(
        load_clean_lines(spark, medium).where("invoice_date IS NOT NULL")
    )
    model = clusters.fit_clusters(rfm_df)
    model.save(spark, str(tmp_path))
    assert clusters.Clusters.load(spark, str(tmp_path)) == model

    pdf = model.label(rfm_df).toPandas()
    features = np.log1p(pdf[list(rfm.MEASURES)].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    spend = pdf["monetary"].astype(float)
    assert spend.groupby(pdf["cluster"]).mean().sort_values().index.tolist() == [
        1,
        2,
        3,
        4,
        5,
    ]
    centroids = features.groupby(pdf["cluster"]).mean().to_numpy()
    nearest_cluster = ((features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert (nearest_cluster == pdf["cluster"]).mean() >= 0.98
    assert compute_inertia(pdf["cluster"]) <= 0.75 * compute_inertia(
        pd.qcut(spend, 5, labels=False)
    )


def test_identical_customers_share_a_cluster(spark):
    lines_df = shops.create_cleaned_lines_df(
        spark, [make_line(1), make_line(2), make_line(3, price=9)]
    )
    rfm_df = rfm.compute_customer_rfm(lines_df)
    labelled_df = clusters.fit_clusters(rfm_df).label(rfm_df)
    assert sorted(labelled_df.select("customer_id", "cluster").collect()) == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_recommendations_beat_popularity_baseline(spark, medium, tmp_path):
    backtest = recommendations.backtest_recommendations(
        load_clean_lines(spark, medium), str(tmp_path)
    )
    assert backtest.quality["model_hits"] > 1.3 * backtest.quality["popularity_hits"]


def test_recommendations_are_complete_lists_of_unpurchased_products(
    spark, awkward_shop, tmp_path
):
    backtest = recommendations.backtest_recommendations(
        load_clean_lines(spark, awkward_shop), str(tmp_path)
    )
    _, purchases = run_sql(
        f"""SELECT DISTINCT customer_id, stock_code,
                invoice_date > max(invoice_date) OVER () - INTERVAL 180 DAY
            FROM ({sql.DATED_CLEAN_LINES}) WHERE stock_code IS NOT NULL""",
        awkward_shop,
    )
    train_purchases = [
        (customer, code) for customer, code, is_holdout in purchases if not is_holdout
    ]
    codes = [code for _, code in train_purchases]
    codes_by_popularity = sorted(
        set(codes), key=lambda code: (-codes.count(code), code)
    )
    all_recs = backtest.rows.collect()
    popularity_hits = 0
    for customer in {customer for customer, _ in train_purchases}:
        unpurchased = [
            code
            for code in codes_by_popularity
            if (customer, code) not in train_purchases
        ]
        customer_recs = sorted(row for row in all_recs if row.customer_id == customer)
        assert [row.rank for row in customer_recs] == list(
            range(1, min(len(unpurchased), 10) + 1)
        )
        assert len({row.stock_code for row in customer_recs} & set(unpurchased)) == len(
            customer_recs
        )
        assert all(
            r.bought_later == ((customer, r.stock_code, True) in purchases)
            for r in customer_recs
        )
        popularity_hits += sum(
            (customer, code, True) in purchases for code in unpurchased[:10]
        )
    assert backtest.quality["popularity_hits"] == popularity_hits


def test_popularity_recommendations_skip_fully_purchased_pages(spark):
    codes = [f"P{number:03}" for number in range(300)]
    unpurchased_by_customer = {
        1: [],
        2: codes[128:],
        3: [*codes[250:253], *codes[290:]],
        4: codes[297:],
    }
    rows = [
        make_line(customer, invoice_no=None, stock_code=code)
        for customer, unpurchased in unpurchased_by_customer.items()
        for code in codes
        if code not in unpurchased
    ]
    buyer_counts = Counter(row["stock_code"] for row in rows)
    expected = [
        (customer, code, rank)
        for customer, unpurchased in unpurchased_by_customer.items()
        for rank, code in enumerate(
            sorted(unpurchased, key=lambda code: -buyer_counts[code])[:10], 1
        )
    ]
    model = recommendations.Recommender(shops.create_cleaned_lines_df(spark, rows))
    assert_same_rows(model.most_popular().collect(), expected)
    assert_same_rows(model.recommend().collect(), expected)


def test_forecast(spark, data_root, tmp_path):
    lines_df = load_clean_lines(spark, str(data_root / "sf0.1"))
    backtest = forecast.backtest_forecast(lines_df, str(tmp_path))
    metrics = backtest.quality
    assert metrics["model_error"] < 0.85 * min(
        metrics["zero_error"], metrics["last_week_error"]
    )

    pdf = backtest.rows.toPandas()
    assert set(pdf.groupby("country").size()) == {28}
    assert pdf["forecast"].between(0, 1e9).all()
    forecast_pdf = spark.read.parquet(f"{tmp_path}/sales_forecast").toPandas()
    assert sorted(set(forecast_pdf["day"])) == [
        pdf["day"].max() + timedelta(n) for n in range(1, 29)
    ]

    altered_backtest = forecast.backtest_forecast(
        with_altered_future(lines_df, 27), f"{tmp_path}/blind"
    )
    assert_same_rows(
        *[
            result.rows.drop("actual_sales").collect()
            for result in (altered_backtest, backtest)
        ]
    )


def test_forecast_is_exact_for_constant_weekly_seasonality(spark, tmp_path):
    rows = [make_line(n, day, 2) for day in range(98) for n in range(1 + day % 7)]
    backtest = forecast.backtest_forecast(
        shops.create_cleaned_lines_df(spark, rows), str(tmp_path)
    )
    expected = {"model_error": 0, "zero_error": 224, "last_week_error": 0}
    assert backtest.quality == pytest.approx(expected)


def test_forecast_allocates_proportional_share_to_sparse_markets(spark, tmp_path):
    rows = [make_line(n, day) for day in range(600) for n in range(3)] + [
        make_line(8, 3, country="Chad")
    ]
    rows += [make_line(9, day, 14, country="Peru") for day in range(0, 600, 7)]
    pdf = forecast.backtest_forecast(
        shops.create_cleaned_lines_df(spark, rows), str(tmp_path)
    ).rows.toPandas()
    totals = pdf.groupby("country")["forecast"].sum()
    assert totals["Peru"] == pytest.approx(4 * 14, rel=0.1) and 0 < totals["Chad"] < 0.1


def test_fit_logs_non_convergence(spark, monkeypatch, caplog):
    rfm_df = rfm.compute_customer_rfm(
        shops.create_cleaned_lines_df(
            spark, [make_line(n, n, n * n) for n in range(1, 40)]
        )
    )
    for module in (likelihood, clusters):
        monkeypatch.setattr(module, "MAX_PASSES", 1)
    likelihood.maximise_likelihood(rfm_df, "ln(rate) - rate * recency", {"rate": 5.0})
    clusters.fit_clusters(rfm_df)
    assert caplog.text.count("not converged") == 2


def simulate_customers(num_customers):
    """Yield synthetic customers drawn from the lifetime model, with their next-year visit counts."""
    rng = np.random.default_rng(1)
    for customer in range(num_customers):
        purchase_rate = rng.gamma(2, 1 / 150)
        dropout_prob = rng.beta(1.5, 6)
        tenure = rng.integers(100, 900)
        num_purchases = rng.geometric(dropout_prob)
        purchase_times = np.cumsum(
            [0, *rng.exponential(1 / purchase_rate, min(num_purchases, 500) - 1)]
        )
        observed_times = purchase_times[purchase_times <= tenure]
        yield {
            "customer_id": customer,
            "visits": len(observed_times),
            "sales": rng.gamma(3 * len(observed_times), 1 / rng.gamma(5, 1 / 40)),
            "tenure_days": tenure,
            "silent_days": int(tenure - observed_times[-1] + 0.5),
            "alive": len(observed_times) < num_purchases,
            "next_year": (
                (purchase_times > tenure) & (purchase_times <= tenure + 365)
            ).sum(),
        }


def test_lifetime_model_is_calibrated(spark):
    histories_df = materialize(
        spark.createDataFrame(pd.DataFrame(simulate_customers(12_000)))
    )
    model = lifetime.LifetimeModel.fit(histories_df)
    assert model.parameters == pytest.approx(
        {"r": 2, "alpha": 150, "a": 1.5, "b": 6, "p": 3, "q": 4, "g": 40}, rel=0.25
    )
    pdf = model.predict(histories_df).toPandas()
    quintile_means = pdf.groupby(
        pd.qcut(pdf["alive_probability"], 5, labels=False)
    ).mean()
    assert quintile_means["alive_probability"].tolist() == pytest.approx(
        quintile_means["alive"].tolist(), abs=0.03
    )
    expected = quintile_means["expected_visits"].tolist()
    actual = quintile_means["next_year"].tolist()
    assert expected == pytest.approx(actual, rel=0.06, abs=0.05)
    assert pdf["visit_value"].mean() == pytest.approx(30, rel=0.03)


def test_frequent_buyer_has_lower_alive_probability_after_same_inactivity(spark):
    rows = [make_line(1, day) for day in range(0, 301, 5)] + [
        make_line(2, 0),
        make_line(2, 300),
        make_line(3, 400),
    ]
    histories_df = lifetime.build_purchase_histories(
        shops.create_cleaned_lines_df(spark, rows)
    )
    model = lifetime.LifetimeModel(
        {"r": 2, "alpha": 150, "a": 1, "b": 6, "p": 3, "q": 4, "g": 40}
    )
    alive_probs = dict(
        model.predict(histories_df).select("customer_id", "alive_probability").collect()
    )
    assert alive_probs[1] < 0.05 and alive_probs[2] > 0.7


def test_promotion_effect_is_separated_from_seasonality(spark):
    rows = []
    for offset in range(365):
        invoice_date = datetime(2023, 1, 1) + timedelta(offset)
        for product in "ABCD":
            is_promoted = product in "AB" and invoice_date.month == 11
            units = (2 if invoice_date.month >= 10 else 1) * (3 if is_promoted else 1)
            price = 8 if is_promoted else 10
            rows.append(
                make_line(
                    price=price,
                    invoice_date=invoice_date,
                    stock_code=product,
                    quantity=units,
                )
            )
    (result,) = promotions.promotion_effect(
        shops.create_cleaned_lines_df(spark, rows)
    ).collect()
    assert (result.campaign_start, result.campaign_end) == (
        date(2023, 11, 1),
        date(2023, 11, 30),
    )
    assert result.promoted_products == 2
    effects = (
        result.promotion_effect,
        result.season_effect,
        result.growth_effect,
        result.standard_error,
    )
    assert effects == pytest.approx((2 * 30 * (48 - 20), 4 * 92 * 10, 0, 0), abs=1e-3)
