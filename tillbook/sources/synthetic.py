"""Generate deterministic synthetic invoice lines at any scale for testing the jobs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, get, lit, pmod, xxhash64

# Value domains for the synthetic dates, invoice numbers, product, quantities, prices and customers.
# Non-positive quantities are returns, and a customer ID of None is a guest.
START = datetime(2024, 1, 1)
END = datetime(2024, 12, 31)
INVOICE_NUMBERS = range(536000, 537000)
STOCK_CODE = "85123A"
QUANTITIES = range(-5, 20)
LOWEST_PRICE, PRICE_LIMIT = 1.0, 50.0
CUSTOMER_IDS = (None, 17850, 14688, 15311, 13047, 18074, 12583, 19000, 19001, 19002)

_PRICE_STEPS = 2**40


def build_timestamp_spine(
    spark: SparkSession, num_rows: int, start: datetime = START, end: datetime = END
) -> DataFrame:
    """Return a 0-based ``row_id`` and evenly spaced ``invoice_date`` values, endpoints included."""
    duration_micros = (end - start) // timedelta(microseconds=1)
    offset_sql = (
        f"CAST(id AS DECIMAL(19, 0)) * {duration_micros} DIV {max(num_rows - 1, 1)}"
    )
    timestamp = expr(
        f"TIMESTAMP_NTZ '{start}' + INTERVAL '0.000001' SECOND * ({offset_sql})"
    )
    return spark.range(num_rows).select(
        col("id").alias("row_id"), timestamp.alias("invoice_date")
    )


def generate_synthetic_lines(
    spark: SparkSession,
    num_rows: int,
    seed: int = 42,
    customers: Sequence[int | None] = CUSTOMER_IDS,
) -> DataFrame:
    """Generate uncleaned invoice lines with independently and uniformly sampled values.

    Each sample is a hash of the seed, column name and row ID. Using ``rand`` would make the values
    depend on the partitioning, and therefore on the cluster size.
    """

    def sample_index(column: str, num_choices: int) -> Column:
        return pmod(xxhash64(lit(seed), lit(column), "row_id"), lit(num_choices))

    customer_ids = array(*map(lit, customers)).cast("array<long>")
    price_step = (PRICE_LIMIT - LOWEST_PRICE) / _PRICE_STEPS
    return build_timestamp_spine(spark, num_rows).select(
        "row_id",
        (
            sample_index("invoice_no", len(INVOICE_NUMBERS)) + INVOICE_NUMBERS.start
        ).alias("invoice_no"),
        lit(STOCK_CODE).alias("stock_code"),
        (sample_index("quantity", len(QUANTITIES)) + QUANTITIES.start).alias(
            "quantity"
        ),
        "invoice_date",
        (sample_index("unit_price", _PRICE_STEPS) * price_step + LOWEST_PRICE).alias(
            "unit_price"
        ),
        get(
            customer_ids, sample_index("customer_id", len(customers)).cast("int")
        ).alias("customer_id"),
    )
