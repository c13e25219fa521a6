"""Clean raw invoice lines into the sales records used by all reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull
from pyspark.sql.types import DoubleType, FloatType, StringType

from tillbook import rules
from tillbook.functions.dates import shift_months
from tillbook.functions.measures import line_sales
from tillbook.functions.spelling import parse_timestamp
from tillbook.rules import Preset

CLEAN = "clean"


def is_paid() -> Column:
    """Whether a line has a positive quantity and price, with or without a customer ID."""
    return expr("quantity > 0 AND unit_price > 0")


def is_clean(preset: Preset = rules.PAID) -> Column:
    """Whether a line is a sale to a known customer. By default, the price must be positive."""
    is_sale = is_paid() if preset.require_positive_price else expr("quantity > 0")
    return isnotnull("customer_id") & is_sale


def is_return() -> Column:
    """Whether a line is a cancellation or return. Zero quantities match; nulls do not."""
    return expr("quantity <= 0")


def cleaning_outcome() -> Column:
    """Return the first cleaning rule that a line fails, or 'clean'."""
    return expr(f"""CASE WHEN customer_id IS NULL THEN 'no_customer'
                 WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
                 WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'
                 ELSE '{CLEAN}' END""")


def _keep_positive(lines: DataFrame, column: str) -> DataFrame:
    positive_lines = lines.filter(f"{column} > 0")
    # Spark orders NaN above every number, but in a float column it represents a missing value.
    is_float = isinstance(lines.schema[column].dataType, (FloatType, DoubleType))
    return positive_lines.filter(f"NOT isnan({column})") if is_float else positive_lines


def drop_nulls(lines: DataFrame, *columns: str) -> DataFrame:
    """Drop lines with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return lines.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def drop_missing_customer(lines: DataFrame) -> DataFrame:
    """Drop lines without a customer ID. Nulls in other columns are preserved."""
    return drop_nulls(lines, "customer_id").dropna(subset="customer_id")


def keep_positive_quantity(lines: DataFrame) -> DataFrame:
    """Drop returns and lines without a quantity. Returns are not netted against sales."""
    return _keep_positive(lines, "quantity")


def keep_positive_price(lines: DataFrame) -> DataFrame:
    """Drop lines with a missing or non-positive price, such as gifts and ledger corrections."""
    return _keep_positive(lines, "unit_price")


def filter_returns(lines: DataFrame) -> DataFrame:
    """Filter raw lines to cancellations and returns."""
    return lines.filter(is_return())


def with_sales(lines: DataFrame) -> DataFrame:
    """Add each line's revenue as ``sales``."""
    return lines.withColumn("sales", line_sales())


def parse_invoice_date(lines: DataFrame, pattern: str | None = None) -> DataFrame:
    """Parse a string ``invoice_date`` as a timestamp; leave other column types unchanged.

    Uses the Spark datetime ``pattern`` if given, otherwise the source CSV date format. Unparseable
    dates become null.
    """
    if not isinstance(lines.schema["invoice_date"].dataType, StringType):
        return lines
    return lines.withColumn("invoice_date", parse_timestamp("invoice_date", pattern))


def shift_invoice_date(
    lines: DataFrame, months: int = rules.SCORED.shift_months
) -> DataFrame:
    """Shift every ``invoice_date`` forward by ``months`` calendar months."""
    return lines.withColumn("invoice_date", shift_months("invoice_date", months))


def clean_lines(raw: DataFrame, preset: Preset = rules.PAID) -> DataFrame:
    """Apply the cleaning rules in ``preset`` and add the ``sales`` column.

    Duplicate rows, lines with null dates and extra columns are preserved.
    """
    lines = keep_positive_quantity(drop_missing_customer(raw))
    if preset.require_positive_price:
        lines = keep_positive_price(lines)
    lines = parse_invoice_date(lines)
    if preset.shift_months:
        lines = shift_invoice_date(lines, preset.shift_months)
    return with_sales(lines)
