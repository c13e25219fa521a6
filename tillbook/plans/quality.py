"""Profiling and data quality reports on the raw data."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import audits, profiling
from tillbook.plans import sql
from tillbook.plans.common import as_report
from tillbook.sources import tables


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and column names of the invoice lines table."""
    return profiling.get_table_shape(tables.invoice_lines(spark, data_dir))


TABLE_SHAPE_SQL = f"""
SELECT count(*) AS rows, 8 AS columns, '{sql.LINE_COLUMNS.replace(" ", "")}' AS column_names
FROM invoice_lines"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of the CSV export."""
    return profiling.preview(tables.csv_lines(spark, data_dir), ["line_no"])


PREVIEW_SQL = "SELECT * FROM csv_lines ORDER BY line_no LIMIT 5"


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the invoice lines table."""
    return profiling.null_counts(tables.invoice_lines(spark, data_dir))


NULL_COUNTS_SQL = r"""
SELECT * FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM invoice_lines)
UNPIVOT (missing_count FOR column_name IN (COLUMNS(*)))"""


def missing_customer_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of invoice lines with a null customer ID."""
    return profiling.compute_missing_customer_share(
        tables.invoice_lines(spark, data_dir)
    )


MISSING_CUSTOMER_PCT_SQL = """
SELECT count(*) AS lines, count(*) - count(customer_id) AS missing_lines,
    round(10000 * missing_lines / nullif(lines, 0)) / 100 AS missing_pct
FROM invoice_lines"""


def returned_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoice lines that are cancellations or returns."""
    return profiling.count_returned_lines(tables.invoice_lines(spark, data_dir))


RETURNED_LINE_COUNT_SQL = (
    "SELECT count(*) AS returned_lines FROM invoice_lines WHERE quantity <= 0"
)


def quantity_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics over all raw quantities."""
    return profiling.compute_box_plot_stats(tables.invoice_lines(spark, data_dir))


QUANTITY_BOX_STATS_SQL = sql.box_plot_stats()


def _summary_sql(table: str, *numeric_cols: str) -> str:
    column_exprs = {name: f"{name}::DOUBLE" for name in numeric_cols} | {
        "invoice_date": "epoch(invoice_date)"
    }
    return " UNION ALL ".join(
        f"""
        SELECT '{name}' AS column_name, count(x) AS value_count,
            count(*) - count(x) AS missing_count,
            avg(x) AS mean, IF(column_name = 'invoice_date', NULL, stddev_samp(x)) AS std,
            min(x) AS minimum, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
            quantile_cont(x, 0.75) AS p75, max(x) AS maximum
        FROM (SELECT IF(isfinite({expr}), {expr}, NULL) AS x FROM {table})"""
        for name, expr in column_exprs.items()
    )


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the invoice lines' numeric and timestamp columns."""
    return profiling.describe(tables.invoice_lines(spark, data_dir))


DESCRIBE_SQL = _summary_sql("invoice_lines", "quantity", "unit_price", "customer_id")


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the storefront dump's numeric and timestamp columns."""
    return profiling.describe(tables.frame_lines(spark, data_dir))


COLUMN_SUMMARY_SQL = _summary_sql(
    "frame_lines", "invoice_no", "quantity", "unit_price", "customer_id"
)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped by each cleaning rule under the basic and scored presets."""
    return audits.cleaning_audit(tables.invoice_lines(spark, data_dir))


CLEANING_AUDIT_SQL = """
WITH checked AS (
    SELECT preset, customer_id, CASE WHEN present IS NULL THEN NULL
        WHEN customer_id IS NULL THEN 'customer'
        WHEN (quantity > 0) IS NOT TRUE THEN 'quantity'
        WHEN preset = 'scored' AND (unit_price > 0) IS NOT TRUE THEN 'price'
        ELSE 'none' END AS fault
    FROM unnest(['basic', 'scored']) AS presets(preset)
    LEFT JOIN (SELECT *, true AS present FROM invoice_lines) ON true)
SELECT preset, count(fault) AS raw_lines, count(*) FILTER (fault = 'customer') AS no_customer,
    count(*) FILTER (fault = 'quantity') AS bad_quantity,
    count(*) FILTER (fault = 'price') AS bad_price,
    count(*) FILTER (fault = 'none') AS clean_lines,
    count(DISTINCT customer_id) FILTER (fault = 'none') AS customers,
    clean_lines > 10000 AS enough_lines
FROM checked GROUP BY preset"""


def monthly_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly invalid line counts and the revenue share lost by dropping guest sales."""
    return audits.compute_monthly_quality(tables.invoice_lines(spark, data_dir))


MONTHLY_QUALITY_TREND_SQL = f"""
SELECT {sql.MONTH} AS month, count(*) AS lines, count(*) - count(customer_id) AS no_customer,
    count(*) FILTER (quantity <= 0) AS returns,
    count(*) FILTER ((unit_price > 0) IS NOT TRUE) AS bad_price,
    count(*) FILTER ({sql.IS_CLEAN}) AS clean_lines,
    sum(paid * (customer_id IS NULL)::INT) / sum(paid) * 100 AS guest_sales_pct
FROM (SELECT *, IF(quantity > 0 AND unit_price > 0, {sql.SALES}, NULL) AS paid FROM invoice_lines)
GROUP BY 1"""


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines and the extra revenue they add, since the jobs do not deduplicate them."""
    return as_report(audits.find_duplicate_lines(tables.invoice_lines(spark, data_dir)))


DUPLICATE_LINE_AUDIT_SQL = f"""
SELECT {sql.LINE_COLUMNS}, count(*) AS copies,
    IF({sql.IS_CLEAN}, {sql.SALES} * (count(*) - 1), 0)::DOUBLE AS extra_sales
FROM invoice_lines GROUP BY {sql.LINE_COLUMNS} HAVING count(*) > 1"""


def invoice_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that distort order counts by spanning multiple customers, countries or days."""
    return audits.find_inconsistent_invoices(tables.invoice_lines(spark, data_dir))


INVOICE_CONSISTENCY_AUDIT_SQL = f"""
SELECT invoice_no, count(*) AS lines, count(DISTINCT customer_id) AS customers,
    count(DISTINCT country) AS countries, count(DISTINCT {sql.DAY}) AS days,
    min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM invoice_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no
HAVING customers > 1 OR countries > 1 OR days > 1"""


def guest_sales_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find guest sales dropped by cleaning whose customer ID can be inferred from the invoice."""
    return as_report(
        audits.find_recoverable_guest_sales(tables.invoice_lines(spark, data_dir))
    )


GUEST_SALES_RECOVERY_SQL = f"""
WITH owners AS (
    SELECT invoice_no, any_value(customer_id) AS owner FROM invoice_lines
    GROUP BY invoice_no HAVING count(DISTINCT customer_id) = 1)
SELECT owner AS customer_id, count(DISTINCT invoice_no) AS invoices, count(*) AS recovered_lines,
    sum({sql.SALES})::DOUBLE AS recovered_sales
FROM invoice_lines l JOIN owners USING (invoice_no)
WHERE l.customer_id IS NULL AND quantity > 0 AND unit_price > 0 GROUP BY owner"""


def feed_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily latency and redelivery metrics for the feed's messages."""
    return audits.compute_feed_lateness(tables.line_feed(spark, data_dir))


FEED_LATENESS_AUDIT_SQL = """
WITH delivered AS (
    SELECT sent_at::DATE AS day, (epoch_us(sent_at) - epoch_us(invoice_date)) / 1e6 AS delay,
        count(*) AS deliveries
    FROM line_feed GROUP BY message_id, sent_at, invoice_date)
SELECT day, count(*) AS messages, sum(deliveries - 1)::BIGINT AS redeliveries,
    count(*) - count(delay) AS undated, count(*) FILTER (delay < 0) AS future_dated,
    count(*) FILTER (delay > 86400) AS late,
    quantile_cont(delay, 0.5) FILTER (delay >= 0) AS median_delay,
    quantile_cont(delay, 0.99) FILTER (delay >= 0) AS p99_delay
FROM delivered GROUP BY day"""
