"""Streaming source and lateness checks for the live feed.

A message may be delivered any number of times. Its duplicates are identical in every column.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tillbook import rules
from tillbook.functions.dates import add_hours
from tillbook.schema import LINE_FEED_SCHEMA


def read_feed(
    spark: SparkSession, inbox: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from Parquet files anywhere under ``inbox``, oldest files first."""
    reader = spark.readStream.schema(LINE_FEED_SCHEMA).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(inbox)


def is_on_time(lateness_hours: int = rules.ALLOWED_LATENESS_HOURS) -> Column:
    """Check that a line was sent at or after its invoice time and within the allowed lateness.

    The check uses only the message itself, so unlike a watermark it is independent of batch
    boundaries and arrival order.
    """
    deadline = add_hours("invoice_date", lateness_hours)
    return col("sent_at").between(col("invoice_date"), deadline)


def lateness_reason(lateness_hours: int = rules.ALLOWED_LATENESS_HOURS) -> Column:
    """Return the reason a line is not on time, or null for on-time lines."""
    return (
        when(isnull("invoice_date"), "undated")
        .when(col("sent_at") < col("invoice_date"), "future_dated")
        .when(~is_on_time(lateness_hours), "late")
    )
