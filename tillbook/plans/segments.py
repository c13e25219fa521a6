"""Customer segmentation, churn and revenue reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import rules
from tillbook.jobs import dashboard
from tillbook.operators import rfm, segments, snapshots
from tillbook.operators.cleaning import drop_nulls
from tillbook.plans import sql
from tillbook.plans.common import as_report, resolve_output_dir, load_clean_lines
from tillbook.sources import tables


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by spend under the basic preset."""
    return as_report(
        segments.top_customers(load_clean_lines(spark, data_dir, rules.BASIC))
    )


TOP_CUSTOMERS_SQL = f"""{sql.WITH_BASIC_CUSTOMERS}
SELECT (row_number() OVER (ORDER BY monetary DESC, customer_id))::INT AS rank, customer_id,
    monetary::DOUBLE AS sales
FROM customers QUALIFY rank <= 5"""


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of customers who have churned."""
    return segments.compute_churn_rate(
        rfm.with_status(rfm.compute_customer_recency(load_clean_lines(spark, data_dir)))
    )


CHURN_RATE_SQL = f"""{sql.WITH_CUSTOMERS}
SELECT count(*) AS customers, count(*) FILTER (churned) AS churned,
    avg(is_churned) * 100 AS churn_rate
FROM customers"""


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of active and churned customers for the status chart."""
    return segments.compute_status_share(
        rfm.with_status(rfm.compute_customer_recency(load_clean_lines(spark, data_dir)))
    )


STATUS_SHARE_SQL = f"""{sql.WITH_CUSTOMERS}
SELECT status, count(*) AS customers, count(*) / sum(count(*)) OVER () * 100 AS share_pct
FROM customers GROUP BY status"""


def segment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue share of the top 20% of customers versus the rest."""
    spend_df = rfm.materialize_customer_spend(load_clean_lines(spark, data_dir))
    return as_report(segments.compute_revenue_share(rfm.with_value_label(spend_df)))


SEGMENT_REVENUE_SHARE_SQL = f"""{sql.WITH_CUSTOMERS}
SELECT is_top_20, count(*) AS customers, sum(monetary)::DOUBLE AS sales,
    count(*) / sum(count(*)) OVER () * 100 AS customer_share_pct,
    sum(monetary) / sum(sum(monetary)) OVER () * 100 AS sales_share_pct
FROM customers GROUP BY is_top_20"""


def rfm_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count, revenue and churn for each combination of RFM scores."""
    lines_df = drop_nulls(load_clean_lines(spark, data_dir), "invoice_date")
    return as_report(segments.build_score_grid(rfm.build_scored_customers(lines_df)))


RFM_SCORE_GRID_SQL = f"""{sql.WITH_DATED_CUSTOMERS}
SELECT r_score, f_score, m_score, count(*) AS customers, sum(monetary)::DOUBLE AS sales,
    count(*) FILTER (churned) AS churned, count(*) FILTER (high_value) AS high_value
FROM customers GROUP BY r_score, f_score, m_score"""


def rfm_named_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM code and marketing segment, such as 'Champions' or 'At risk'."""
    scored_df = rfm.build_scored_customers(
        drop_nulls(load_clean_lines(spark, data_dir), "invoice_date")
    )
    segmented_df = segments.with_named_segment(scored_df)
    return as_report(
        segmented_df.select("customer_id", "monetary", "rfm_code", "named_segment")
    )


RFM_NAMED_SEGMENTS_SQL = f"""{sql.WITH_DATED_CUSTOMERS}
SELECT customer_id, monetary::DOUBLE AS monetary, concat(r_score, f_score, m_score) AS rfm_code,
    CASE WHEN r_score <= 2 THEN ['Hibernating', 'At risk', 'Cannot lose'][(f_score + 1) // 2]
        WHEN f_score >= 4 THEN IF(r_score = 5, 'Champions', 'Loyal')
        WHEN r_score = 3 THEN IF(f_score = 3, 'Need attention', 'About to sleep')
        WHEN f_score = 1 THEN IF(r_score = 5, 'Newcomers', 'Promising')
        ELSE 'Potential loyalists' END AS named_segment
FROM customers"""


def revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend with their cumulative revenue share, for marketing budgeting."""
    return as_report(segments.compute_revenue_pareto(load_clean_lines(spark, data_dir)))


REVENUE_PARETO_SQL = f"""{sql.WITH_CUSTOMERS}
SELECT customer_id, monetary::DOUBLE AS sales, row_number() OVER best AS rank,
    rank / count(*) OVER () * 100 AS customers_pct,
    sum(monetary) OVER best / sum(monetary) OVER () * 100 AS cumulative_sales_pct
FROM customers WINDOW best AS (ORDER BY monetary DESC, customer_id)"""


def preset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose labels differ between the basic and scored presets."""
    return as_report(segments.compare_presets(tables.invoice_lines(spark, data_dir)))


PRESET_COMPARISON_SQL = f"""{sql.WITH_BASIC_CUSTOMERS},
moved AS (SELECT * REPLACE (invoice_date + INTERVAL 157 MONTH AS invoice_date) FROM ({sql.CLEAN_LINES}))
SELECT customer_id, b.monetary::DOUBLE AS basic_spend, s.monetary::DOUBLE AS scored_spend,
    b.high_value AS basic_high_value, s.high_value AS scored_high_value,
    b.churned AS basic_churned, s.churned AS scored_churned
FROM customers b LEFT JOIN ({sql.customers("moved")}) s USING (customer_id)
WHERE s.monetary IS NULL OR b.high_value != s.high_value OR b.churned != s.churned"""


def label_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer label transitions over the last 180 days."""
    return as_report(
        segments.compute_label_migration(load_clean_lines(spark, data_dir))
    )


LABEL_MIGRATION_SQL = f"""{sql.WITH_DATED_CUSTOMERS},
earlier AS (SELECT * FROM sold QUALIFY invoice_date <= max(invoice_date) OVER () - INTERVAL 180 DAY)
SELECT coalesce(b.is_top_20, 'New') AS value_before, coalesce(b.status, 'New') AS status_before,
    n.is_top_20 AS value_now, n.status AS status_now, count(*) AS customers,
    sum(n.monetary - coalesce(b.monetary, 0))::DOUBLE AS sales_since
FROM customers n LEFT JOIN ({sql.customers("earlier")}) b USING (customer_id) GROUP BY 1, 2, 3, 4"""


def net_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime value and value label, gross and net of returns."""
    return as_report(
        segments.compute_net_customer_value(tables.invoice_lines(spark, data_dir))
    )


NET_CUSTOMER_VALUE_SQL = f"""
WITH buyers AS (
    SELECT customer_id, sum({sql.SALES}) FILTER (quantity > 0) AS gross, sum({sql.SALES}) AS net
    FROM invoice_lines WHERE customer_id IS NOT NULL AND unit_price > 0
    GROUP BY customer_id HAVING max(quantity) > 0)
SELECT customer_id, gross::DOUBLE AS gross_sales, (gross - net)::DOUBLE AS refunds,
    net::DOUBLE AS net_sales,
    IF(100 * gross >= (SELECT {sql.percentile_x100("gross", 80)} FROM buyers), 'High-Value', 'Standard')
        AS gross_label,
    IF(100 * net >= (SELECT {sql.percentile_x100("net", 80)} FROM buyers), 'High-Value', 'Standard')
        AS net_label
FROM buyers"""


def remarketing_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export churned high-value customers with their top market and product as a win-back list."""
    lines_df = load_clean_lines(spark, data_dir)
    return as_report(
        dashboard.export_win_back_audience(
            lines_df, resolve_output_dir(spark, output_dir)
        )
    )


REMARKETING_AUDIENCE_SQL = f"""{sql.WITH_CUSTOMERS}
SELECT customer_id, row_number() OVER (ORDER BY monetary DESC, customer_id) AS priority,
    monetary::DOUBLE AS sales, last_purchase,
    (SELECT country FROM sold s WHERE s.customer_id = c.customer_id AND country IS NOT NULL
        GROUP BY country ORDER BY sum(s.sales) DESC, country LIMIT 1) AS country,
    (SELECT stock_code FROM sold s WHERE s.customer_id = c.customer_id AND stock_code IS NOT NULL
        GROUP BY stock_code ORDER BY sum(s.sales) DESC, stock_code LIMIT 1) AS stock_code
FROM customers c WHERE high_value AND churned"""


def dashboard_customer_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a deterministic 10% sample of customers, stratified by label, with all their lines."""
    lines_df = load_clean_lines(spark, data_dir)
    return as_report(
        dashboard.export_sample(lines_df, resolve_output_dir(spark, output_dir))
    )


def label_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project current customers twelve months ahead across the four value/status label pairs."""
    return snapshots.project_label_mix(load_clean_lines(spark, data_dir))
