"""Reader for six-column DataFrame dumps with float IDs and prices, and NaN for missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, when
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from tillbook.schema import FRAME_LINES_SCHEMA, PRICE_TYPE, SchemaError, require_columns

_ACCEPTED_TYPES = {
    "invoice_no": (IntegralType, StringType),
    "stock_code": StringType,
    "quantity": IntegralType,
    "invoice_date": TimestampNTZType,
    "unit_price": NumericType,
    "customer_id": NumericType,
}


def read_frame_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dump as typed but uncleaned invoice lines."""
    return cast_frame_dump(spark.read.parquet(path))


def cast_frame_dump(df: DataFrame) -> DataFrame:
    """Validate a dump's six-column schema, then cast customer IDs to long and prices to decimal.

    NaN, fractional IDs and out-of-range values become null. Prices are rounded half up.
    """
    require_columns(df, tuple(FRAME_LINES_SCHEMA.names))
    invalid_types = {
        name: df.schema[name].dataType.simpleString()
        for name, accepted_types in _ACCEPTED_TYPES.items()
        if not isinstance(df.schema[name].dataType, accepted_types)
    }
    if invalid_types:
        raise SchemaError(
            f"unusable column types {invalid_types}; expected {FRAME_LINES_SCHEMA.simpleString()}"
        )

    raw_id = col("customer_id")
    price = col("unit_price")
    long_id = raw_id.try_cast("long")
    is_lossless = long_id == raw_id
    if isinstance(df.schema["customer_id"].dataType, (FloatType, DoubleType)):
        # The upper bound excludes both NaN and 2**63, which Spark would cast to the maximum bigint.
        is_lossless = (raw_id < 2.0**63) & is_lossless
    # Failed casts are slow, so check for the common NaN case before casting.
    decimal_price = when(~isnan(price), price.try_cast(PRICE_TYPE))
    return df.withColumns(
        {"customer_id": when(is_lossless, long_id), "unit_price": decimal_price}
    )
