"""Sketch- and model-based reports. They have no exact SQL equivalent, so tests check their error."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.history import store_market_summaries
from tillbook.models import (
    clusters,
    forecast,
    lifetime,
    outlook,
    promotions,
    recommendations,
)
from tillbook.operators import orders, rfm, sketches
from tillbook.operators.cleaning import drop_nulls
from tillbook.plans.common import as_report, resolve_output_dir, load_clean_lines
from tillbook.sources import tables


def _load_dated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = rfm.compute_customer_rfm(
        drop_nulls(load_clean_lines(spark, data_dir), "invoice_date")
    )
    return customers.select("customer_id", *rfm.MEASURES)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label customers using approximate quantiles."""
    return as_report(
        sketches.with_approx_scores(_load_dated_customers(spark, data_dir))
    )


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct orders and customers by month and country from stored sketches."""
    summaries = store_market_summaries(
        load_clean_lines(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return as_report(sketches.roll_up_summaries(summaries))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw invoice lines in one scan: nulls, approximate distinct counts and quartiles."""
    return sketches.approx_profile(tables.invoice_lines(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.2 percent of units sold, without aggregating every product."""
    return sketches.find_heavy_hitters(load_clean_lines(spark, data_dir))


def churn_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return predicted churn probability and actual outcome for customers active six months ago."""
    return outlook.predict_churn(
        load_clean_lines(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).rows


def future_spend_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's predicted and actual spend over the latest six months."""
    backtest = outlook.predict_spend(
        load_clean_lines(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return as_report(backtest.rows)


def rfm_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments, numbered by ascending mean spend."""
    customers = _load_dated_customers(spark, data_dir)
    model = clusters.fit_clusters(customers)
    model.save(spark, resolve_output_dir(spark, output_dir))
    return as_report(model.label(customers))


def product_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten new products per customer as of six months ago and flag those later bought."""
    lines = load_clean_lines(spark, data_dir)
    return recommendations.backtest_recommendations(
        lines, resolve_output_dir(spark, output_dir)
    ).rows


def market_sales_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return forecast and actual daily revenue per market for the latest 28 days."""
    backtest = forecast.backtest_forecast(
        load_clean_lines(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return as_report(backtest.rows)


def customer_alive_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's probability of being active and expected value for the next year."""
    histories = lifetime.build_purchase_histories(load_clean_lines(spark, data_dir))
    return lifetime.LifetimeModel.fit(histories).predict(histories)


def promotion_effect_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each year-end sales uplift into trend, promotion and seasonal effects."""
    return as_report(promotions.promotion_effect(load_clean_lines(spark, data_dir)))


def order_value_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95 percent confidence interval for each month's average order value, to
    distinguish real changes from noise."""
    return orders.bootstrap_confidence_intervals(load_clean_lines(spark, data_dir))
