"""Reports that run the CSV jobs end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.jobs.basic import run_basic
from tillbook.jobs.dashboard import run_cards
from tillbook.jobs.profile import run_dump_profile, run_profile
from tillbook.jobs.scored import run_scored
from tillbook.operators import rfm
from tillbook.plans import sql
from tillbook.plans.common import as_report, resolve_output_dir, load_clean_lines
from tillbook.sources import replay, tables
from tillbook.sources.exports import read_export, write_export
from tillbook.sources.raw_csv import UNREADABLE_FIELDS, read_raw_csv
from tillbook.sources.scratch import new_scratch_path


def _restore_raw_export(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived export as CSV files and return their directory."""
    path = new_scratch_path(spark, "raw-export")
    replay.restore_csv_export(tables.csv_lines(spark, data_dir), path)
    return path


def _with_typed_line_no(lines: DataFrame) -> DataFrame:
    """Cast ``line_no`` to long, since the jobs pass extra columns through as strings."""
    return lines.withColumn("line_no", col("line_no").cast("long"))


_WITH_SCORED = f"""
WITH sold AS (
    SELECT * REPLACE (invoice_date + INTERVAL 157 MONTH AS invoice_date), {sql.SALES} AS sales
    FROM ({sql.TYPED_CSV}) WHERE {sql.IS_CLEAN}),
customers AS ({sql.customers("sold")})"""

_WITH_BASIC = f"""
WITH typed AS ({sql.TYPED_FRAME}),
sold AS (
    SELECT *, {sql.SALES} AS sales FROM typed WHERE customer_id IS NOT NULL AND quantity > 0),
customers AS ({sql.customers("sold")})"""


def scored_customer_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the scored job's customers: measures, quintile scores, value label and churn status."""
    source = _restore_raw_export(spark, data_dir)
    target = resolve_output_dir(spark, output_dir)
    return as_report(run_scored(spark, source, target, export_lines=False).customers)


SCORED_CUSTOMER_EXPORT_SQL = f"""{_WITH_SCORED}
SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary,
    r_score, f_score, m_score, is_top_20, status
FROM customers"""


def scored_line_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the scored job's clean lines with their shifted dates, sales and labels."""
    result = run_scored(
        spark,
        _restore_raw_export(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )
    return as_report(_with_typed_line_no(result.lines))


SCORED_LINE_EXPORT_SQL = f"""{_WITH_SCORED}
SELECT line_no, {sql.LINE_COLUMNS}, sales::DOUBLE AS sales, is_top_20, status
FROM sold JOIN customers USING (customer_id)"""


def basic_customer_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the basic job's customers: lifetime value, order value, churn flag and segment."""
    source = tables.table_path(data_dir, "frame_lines")
    target = resolve_output_dir(spark, output_dir)
    return as_report(run_basic(spark, source, target, export_lines=False).customers)


BASIC_CUSTOMER_EXPORT_SQL = f"""{_WITH_BASIC}
SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary,
    monetary::DOUBLE AS customer_ltv,
    monetary::DOUBLE / nullif(frequency, 0) AS average_order_value, is_churned, segment
FROM customers"""


def basic_line_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the basic job's clean lines with their sales, segment and churn flag."""
    source = tables.table_path(data_dir, "frame_lines")
    target = resolve_output_dir(spark, output_dir)
    lines = run_basic(spark, source, target).lines
    return as_report(lines.withColumn("unit_price", col("unit_price").cast("double")))


BASIC_LINE_EXPORT_SQL = f"""{_WITH_BASIC}
SELECT invoice_no, stock_code, quantity, invoice_date, unit_price::DOUBLE AS unit_price,
    customer_id, sales::DOUBLE AS sales, segment, is_churned
FROM sold JOIN customers USING (customer_id)"""


def dashboard_kpi_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the two scored exports and compute the dashboard's KPI cards from them."""
    return as_report(
        run_cards(
            spark,
            _restore_raw_export(spark, data_dir),
            resolve_output_dir(spark, output_dir),
        )
    )


DASHBOARD_KPI_CARDS_SQL = f"""{_WITH_SCORED},
months AS (SELECT *, {sql.MONTH} AS month, max({sql.MONTH}) OVER () AS latest FROM sold),
cards AS (
    SELECT coalesce(sum(sales), 0)::DOUBLE AS total_sales,
        count(DISTINCT invoice_no) AS total_orders,
        max(latest) AS latest_month, sum(sales) FILTER (month = latest) AS this_month,
        sum(IF(month = latest - INTERVAL 1 MONTH, sales, 0)) FILTER (month < latest) AS last_month
    FROM months)
SELECT total_sales, total_orders, total_sales / nullif(total_orders, 0) AS average_order_value,
    (SELECT avg(is_churned) * 100 FROM customers) AS churn_rate, latest_month,
    (this_month - last_month) / nullif(last_month, 0) * 100 AS growth_pct,
    ['down', 'flat', 'up'][2 + sign(this_month - last_month)] AS direction
FROM cards"""


def _profile_sql(source_sql: str, columns: int, **numeric_exprs: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {expr}::DOUBLE" for name, expr in numeric_exprs.items()
    )
    return f"""
WITH raw AS ({source_sql}),
nulls AS (SELECT count(*) - count(COLUMNS(*)) AS "\\0" FROM raw),
numbers AS (
    SELECT item, CASE item {when_clauses} END AS x
    FROM unnest({list(numeric_exprs)}) AS items(item) LEFT JOIN raw ON true),
summary AS (
    SELECT item, count(x)::DOUBLE AS count, avg(x) AS mean, min(x) AS min,
        IF(item = 'invoice_date', NULL, stddev_samp(x)) AS std,
        quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75,
        max(x) AS max
    FROM numbers GROUP BY item),
fenced AS (
    SELECT x, p25, p75, x BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25) AS inside
    FROM numbers JOIN summary USING (item) WHERE item = 'quantity'),
box AS (
    SELECT least(min(p25), min(x) FILTER (inside)) AS low_whisker,
        greatest(max(p75), max(x) FILTER (inside)) AS high_whisker,
        (count(*) FILTER (NOT inside))::DOUBLE AS outliers
    FROM fenced),
spenders AS (
    SELECT customer_id, coalesce(sum({sql.SALES}), 0) AS sales FROM raw
    WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5)
SELECT 'shape' AS section, 'table' AS item, 'rows' AS metric, count(*)::DOUBLE AS value FROM raw
UNION ALL SELECT 'shape', 'table', 'columns', {columns}
UNION ALL SELECT 'missing', item, 'count', n FROM nulls UNPIVOT (n FOR item IN (COLUMNS(*)))
UNION ALL SELECT 'missing', 'customer_id', 'percent',
    round(10000 * (count(*) - count(customer_id)) / nullif(count(*), 0)) / 100 FROM raw
UNION ALL SELECT 'summary', item, metric, x
    FROM summary UNPIVOT INCLUDE NULLS (x FOR metric IN (COLUMNS(* EXCLUDE (item))))
UNION ALL SELECT 'box', 'quantity', metric, x
    FROM box UNPIVOT INCLUDE NULLS (x FOR metric IN (COLUMNS(*)))
UNION ALL SELECT 'returns', 'quantity', 'lines', count(*) FILTER (quantity <= 0) FROM raw
UNION ALL SELECT 'top_customers', customer_id::VARCHAR, 'sales', sales::DOUBLE FROM spenders"""


_PROFILED = {name: name for name in ("quantity", "unit_price", "customer_id")}


def raw_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality profile of the raw CSV export."""
    return run_profile(spark, _restore_raw_export(spark, data_dir)).report


RAW_PROFILE_REPORT_SQL = _profile_sql(
    f"SELECT * EXCLUDE (line_no) FROM ({sql.TYPED_CSV})", 8, **_PROFILED
)


def typed_dump_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality profile of the other storefront's typed dump."""
    return run_dump_profile(spark, tables.table_path(data_dir, "frame_lines")).report


TYPED_DUMP_PROFILE_SQL = _profile_sql(
    sql.TYPED_FRAME,
    6,
    invoice_no="invoice_no",
    invoice_date="epoch(invoice_date)",
    **_PROFILED,
)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record of the raw CSV export, typed but not cleaned."""
    return _with_typed_line_no(
        read_raw_csv(spark, _restore_raw_export(spark, data_dir)).drop(
            UNREADABLE_FIELDS
        )
    )


CSV_SCAN_SQL = sql.TYPED_CSV


def _export_and_read_back(
    rows: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    spark = rows.sparkSession
    target = resolve_output_dir(spark, output_dir)
    write_export(rows, target, name)
    return as_report(read_export(spark, target, name, rows.schema))


def customer_csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export customers scored on historical data to CSV and read them back."""
    return _export_and_read_back(
        rfm.build_scored_customers(load_clean_lines(spark, data_dir)),
        output_dir,
        "customers",
    )


CUSTOMER_CSV_SINK_SQL = f"""{sql.WITH_CUSTOMERS}
SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary,
    r_score, f_score, m_score, is_top_20, status
FROM customers"""


def transaction_csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export clean historical lines with their customer labels to CSV and read them back."""
    lines = load_clean_lines(spark, data_dir)
    labelled_lines = rfm.label_lines(lines, rfm.build_labelled_customers(lines))
    return _export_and_read_back(labelled_lines, output_dir, "transactions")


TRANSACTION_CSV_SINK_SQL = f"""{sql.WITH_CUSTOMERS}
SELECT {sql.LINE_COLUMNS}, sales::DOUBLE AS sales, is_top_20, status
FROM sold JOIN customers USING (customer_id)"""
