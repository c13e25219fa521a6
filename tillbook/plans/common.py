"""Shared input and output helpers for reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

from tillbook import rules
from tillbook.operators.cleaning import clean_lines
from tillbook.schema import PRICE_TYPE
from tillbook.sources import tables
from tillbook.sources.scratch import new_scratch_path


def load_clean_lines(
    spark: SparkSession, data_dir: str, preset: rules.Preset = rules.PAID
) -> DataFrame:
    """Read the historical invoice lines and clean them with the given preset."""
    return clean_lines(tables.invoice_lines(spark, data_dir), preset)


def as_report(df: DataFrame) -> DataFrame:
    """Cast exact decimal sums to doubles as the final step. Unit prices remain decimals."""
    decimal_fields = [
        field for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    sum_cols = [field.name for field in decimal_fields if field.dataType != PRICE_TYPE]
    return df.withColumns({name: expr(f"double({name})") for name in sum_cols})


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")
