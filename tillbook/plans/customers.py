"""Reports on customer measures, scores and labels computed from historical invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import rules
from tillbook.functions.dates import add_days
from tillbook.jobs.history import backfill_monthly_scores
from tillbook.operators import rfm
from tillbook.operators.joins import collect_literal
from tillbook.operators.quantiles import compute_order_statistics
from tillbook.plans import sql
from tillbook.plans.common import as_report, resolve_output_dir, load_clean_lines
from tillbook.schema import with_csv_headers


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot timestamp used to calculate recency."""
    return rfm.get_snapshot_date(load_clean_lines(spark, data_dir))


SNAPSHOT_DATE_SQL = (
    f"SELECT max(invoice_date) + INTERVAL 1 DAY AS snapshot FROM ({sql.CLEAN_LINES})"
)


def recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of full days between each customer's last purchase and the snapshot."""
    return rfm.compute_customer_recency(load_clean_lines(spark, data_dir)).select(
        "customer_id", "recency"
    )


RECENCY_SQL = f"{sql.WITH_CUSTOMERS} SELECT customer_id, recency FROM customers"


def frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct invoices per customer."""
    return rfm.aggregate_customer_totals(load_clean_lines(spark, data_dir)).select(
        "customer_id", "frequency"
    )


FREQUENCY_SQL = f"{sql.WITH_CUSTOMERS} SELECT customer_id, frequency FROM customers"


def monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total spend."""
    return as_report(
        rfm.aggregate_customer_spend(load_clean_lines(spark, data_dir)).drop(
            "last_purchase"
        )
    )


MONETARY_SQL = f"""{sql.WITH_CUSTOMERS}
SELECT customer_id, monetary::DOUBLE AS monetary FROM customers"""


def rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value in a single scan."""
    customers = rfm.compute_customer_rfm(load_clean_lines(spark, data_dir))
    return as_report(customers.select("customer_id", *rfm.MEASURES))


RFM_MEASURES_SQL = f"""{sql.WITH_CUSTOMERS}
SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary FROM customers"""


def rename_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM measures with the dashboard's column names."""
    return with_csv_headers(rfm_measures(spark, data_dir))


RENAME_MEASURES_SQL = f"""
SELECT * FROM ({RFM_MEASURES_SQL}) AS renamed(CustomerID, Recency, Frequency, Monetary)"""


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's historical lifetime value under the basic rules."""
    totals = rfm.aggregate_customer_totals(
        load_clean_lines(spark, data_dir, rules.BASIC)
    )
    return as_report(
        rfm.with_lifetime_value(totals).select("customer_id", "customer_ltv")
    )


CUSTOMER_LTV_SQL = f"""{sql.WITH_BASIC_CUSTOMERS}
SELECT customer_id, monetary::DOUBLE AS customer_ltv FROM customers"""


def customer_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average order value under the basic rules."""
    totals = rfm.aggregate_customer_totals(
        load_clean_lines(spark, data_dir, rules.BASIC)
    )
    return rfm.with_lifetime_value(totals).select("customer_id", "average_order_value")


CUSTOMER_AOV_SQL = f"""{sql.WITH_BASIC_CUSTOMERS}
SELECT customer_id, monetary::DOUBLE / nullif(frequency, 0) AS average_order_value FROM customers"""


def churn_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn flag (1 or 0) under the basic rules."""
    customers = rfm.compute_customer_recency(
        load_clean_lines(spark, data_dir, rules.BASIC)
    )
    return rfm.with_churn_flag(customers).select("customer_id", "recency", "is_churned")


CHURN_FLAG_SQL = f"""{sql.WITH_BASIC_CUSTOMERS}
SELECT customer_id, recency, is_churned FROM customers"""


def churn_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer as active or churned."""
    return rfm.with_status(recency(spark, data_dir))


CHURN_STATUS_SQL = (
    f"{sql.WITH_CUSTOMERS} SELECT customer_id, recency, status FROM customers"
)


def top20_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend threshold at or above which a customer is high-value."""
    spend = rfm.materialize_customer_spend(load_clean_lines(spark, data_dir))
    cut_points = compute_order_statistics(
        spend, ["monetary"], [rules.HIGH_VALUE_PERCENTILE]
    )
    return cut_points.agg(F.max("edge").alias("threshold"))


TOP20_THRESHOLD_SQL = f"""{sql.WITH_CUSTOMERS}
SELECT {sql.percentile_x100("monetary", 80)}::DOUBLE / 100 AS threshold FROM customers"""


def top20_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend and value label."""
    return as_report(
        rfm.with_value_label(
            rfm.materialize_customer_spend(load_clean_lines(spark, data_dir))
        )
    )


TOP20_LABEL_SQL = f"""{sql.WITH_CUSTOMERS}
SELECT customer_id, monetary::DOUBLE AS monetary, is_top_20 FROM customers"""


def value_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend and segment under the basic rules."""
    return as_report(
        rfm.with_segment(
            rfm.materialize_customer_spend(
                load_clean_lines(spark, data_dir, rules.BASIC)
            )
        )
    )


VALUE_SEGMENT_SQL = f"""{sql.WITH_BASIC_CUSTOMERS}
SELECT customer_id, monetary::DOUBLE AS monetary, segment FROM customers"""


def customer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's value label and churn status, used as dashboard filters."""
    return rfm.build_labelled_customers(load_clean_lines(spark, data_dir)).select(
        "customer_id", *rfm.LABELS
    )


CUSTOMER_LABELS_SQL = (
    f"{sql.WITH_CUSTOMERS} SELECT customer_id, is_top_20, status FROM customers"
)


def frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by invoice count, breaking ties by customer ID."""
    return rfm.with_frequency_rank(frequency(spark, data_dir)).select(
        "customer_id", "frequency", "frequency_rank"
    )


FREQUENCY_RANK_SQL = f"""{sql.WITH_CUSTOMERS}
SELECT customer_id, frequency, standing AS frequency_rank FROM customers"""


def _build_score_report(
    spark: SparkSession, data_dir: str, measure: str, score: str
) -> DataFrame:
    scored = rfm.build_scored_customers(load_clean_lines(spark, data_dir))
    return as_report(scored.select("customer_id", measure, score))


def r_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by recency quintile; the most recent score 5."""
    return _build_score_report(spark, data_dir, "recency", "r_score")


R_SCORE_SQL = (
    f"{sql.WITH_CUSTOMERS} SELECT customer_id, recency, r_score FROM customers"
)


def f_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by frequency rank quintile; the most frequent score 5."""
    return _build_score_report(spark, data_dir, "frequency", "f_score")


F_SCORE_SQL = (
    f"{sql.WITH_CUSTOMERS} SELECT customer_id, frequency, f_score FROM customers"
)


def m_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by spend quintile; the highest spenders score 5."""
    return _build_score_report(spark, data_dir, "monetary", "m_score")


M_SCORE_SQL = f"""{sql.WITH_CUSTOMERS}
SELECT customer_id, monetary::DOUBLE AS monetary, m_score FROM customers"""


def rfm_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quintile cut points of the RFM measures with their snapshot timestamp."""
    customers = rfm.compute_customer_rfm(load_clean_lines(spark, data_dir))
    snapshot = collect_literal(customers, add_days(F.max("last_purchase"), 1))
    return rfm.compute_cut_points(customers).withColumn("snapshot", snapshot)


RFM_CUT_POINTS_SQL = f"""{sql.WITH_CUSTOMERS},
measured AS (
    SELECT measure, percentile,
        CASE measure WHEN 'recency' THEN recency WHEN 'frequency' THEN frequency
            ELSE monetary END AS x
    FROM unnest(['recency', 'frequency', 'monetary']) AS measures(measure),
        unnest([0, 20, 40, 60, 80, 100]) AS percentiles(percentile)
        LEFT JOIN customers ON true)
SELECT measure, percentile, {sql.percentile_x100("x", "percentile")}::DOUBLE / 100 AS edge,
    ({SNAPSHOT_DATE_SQL}) AS snapshot
FROM measured GROUP BY measure, percentile"""


def rfm_monthly_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill month-end snapshots of the scored customer table for every month with sales."""
    lines = load_clean_lines(spark, data_dir)
    return as_report(
        backfill_monthly_scores(lines, resolve_output_dir(spark, output_dir))
    )


RFM_MONTHLY_BACKFILL_SQL = f"""
WITH sold AS ({sql.DATED_CLEAN_LINES}),
so_far AS (
    SELECT * FROM sold
    JOIN (SELECT DISTINCT {sql.MONTH} AS month FROM sold) ON {sql.MONTH} <= month)
SELECT part AS month, customer_id, recency, frequency, monetary::DOUBLE AS monetary,
    r_score, f_score, m_score, is_top_20, status
FROM ({sql.customers("so_far", "month")})"""
