"""Reports with one row per invoice line: individual cleaning steps and label enrichment."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import rules
from tillbook.functions import dates
from tillbook.operators import cleaning, rfm
from tillbook.operators.retention import latest_purchase
from tillbook.plans import sql
from tillbook.plans.common import as_report, load_clean_lines
from tillbook.sources import synthetic, tables


def drop_missing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a non-null customer ID."""
    return cleaning.drop_missing_customer(tables.invoice_lines(spark, data_dir))


DROP_MISSING_CUSTOMER_SQL = "SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL"


def positive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a positive quantity, which excludes returns and stock corrections."""
    return cleaning.keep_positive_quantity(tables.invoice_lines(spark, data_dir))


POSITIVE_QUANTITY_SQL = "SELECT * FROM invoice_lines WHERE quantity > 0"


def positive_quantity_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a positive quantity and unit price."""
    return cleaning.keep_positive_price(positive_quantity(spark, data_dir))


POSITIVE_QUANTITY_PRICE_SQL = (
    "SELECT * FROM invoice_lines WHERE quantity > 0 AND unit_price > 0"
)


def returned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select cancellation and return lines."""
    return cleaning.filter_returns(tables.invoice_lines(spark, data_dir))


RETURNED_LINES_SQL = "SELECT * FROM invoice_lines WHERE quantity <= 0"


def line_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw line with its revenue."""
    return as_report(cleaning.with_sales(tables.invoice_lines(spark, data_dir)))


LINE_SALES_SQL = f"SELECT *, ({sql.SALES})::DOUBLE AS sales FROM invoice_lines"


def parse_invoice_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV record's invoice date as a timestamp."""
    records = tables.csv_lines(spark, data_dir)
    return cleaning.parse_invoice_date(records.select("line_no", "invoice_date"))


PARSE_INVOICE_DATE_SQL = f"SELECT line_no, invoice_date FROM ({sql.TYPED_CSV})"


def shift_invoice_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each CSV record's invoice date into the reporting period."""
    return cleaning.shift_invoice_date(parse_invoice_date(spark, data_dir))


SHIFT_INVOICE_DATE_SQL = f"""
SELECT line_no, invoice_date + INTERVAL 157 MONTH AS invoice_date FROM ({sql.TYPED_CSV})"""


def add_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's invoice timestamp and the timestamp 24 hours later."""
    next_day = dates.add_days("invoice_date", 1).alias("next_day")
    return tables.invoice_lines(spark, data_dir).select(
        "invoice_no", "invoice_date", next_day
    )


ADD_DAYS_SQL = """
SELECT invoice_no, invoice_date, invoice_date + INTERVAL 24 HOUR AS next_day FROM invoice_lines"""


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of full days between each clean line and the latest sale."""
    lines = load_clean_lines(spark, data_dir)
    age_days = dates.elapsed_days("invoice_date", latest_purchase(lines))
    return lines.select("invoice_no", "invoice_date", age_days.alias("elapsed_days"))


ELAPSED_DAYS_SQL = f"""
SELECT invoice_no, invoice_date,
    {sql.full_days_between("invoice_date", "max(invoice_date) OVER ()")} AS elapsed_days
FROM ({sql.CLEAN_LINES})"""


def enrich_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich historical lines with the customer's segment and churn flag under the basic rules."""
    lines = load_clean_lines(spark, data_dir, rules.BASIC)
    return as_report(
        rfm.label_lines(lines, rfm.build_basic_customers(lines), rfm.BASIC_LABELS)
    )


ENRICH_BASIC_SQL = f"""{sql.WITH_BASIC_CUSTOMERS}
SELECT {sql.LINE_COLUMNS}, sales::DOUBLE AS sales, segment, is_churned
FROM sold JOIN customers USING (customer_id)"""


def enrich_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich historical paid lines with the customer's value label and churn status."""
    lines = load_clean_lines(spark, data_dir)
    return as_report(rfm.label_lines(lines, rfm.build_labelled_customers(lines)))


ENRICH_SCORED_SQL = f"""{sql.WITH_CUSTOMERS}
SELECT {sql.LINE_COLUMNS}, sales::DOUBLE AS sales, is_top_20, status
FROM sold JOIN customers USING (customer_id)"""


def timestamp_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate evenly spaced timestamps across 2024, one per row of the storefront dump."""
    return synthetic.build_timestamp_spine(
        spark, tables.frame_lines(spark, data_dir).count()
    )


TIMESTAMP_SPINE_SQL = """
SELECT row_id, TIMESTAMP '2024-01-01' + to_microseconds(
    (row_id::HUGEINT * 365 * 86400000000 // greatest(count(*) OVER () - 1, 1))::BIGINT
) AS invoice_date
FROM (SELECT row_number() OVER () - 1 AS row_id FROM frame_lines)"""


def synthetic_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic synthetic version of the storefront dump with the same row count."""
    return synthetic.generate_synthetic_lines(
        spark, tables.frame_lines(spark, data_dir).count()
    )
