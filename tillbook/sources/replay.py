"""Restore archived input to its original format so it can be replayed through a job.

Archives are Parquet tables, whereas jobs read a CSV export or a feed inbox. No rows are added,
modified or dropped in the conversion.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit, zeroifnull

from tillbook.functions.dates import elapsed_seconds
from tillbook.functions.measures import safe_divide
from tillbook.operators.joins import collect_literals
from tillbook.schema import with_csv_headers
from tillbook.sources import files
from tillbook.sources.records import ENCODING
from tillbook.sources.scratch import new_scratch_path

# Files are fastest to read unsplit, so write enough of them to parallelize the read.
MIN_FILE_RECORDS = 10_000
MAX_FILE_RECORDS = 1_000_000


def restore_csv_export(records: DataFrame, path: str) -> None:
    """Write archived records to the new directory ``path`` in the shop's CSV export format."""
    records_per_core = (
        records.count() // records.sparkSession.sparkContext.defaultParallelism + 1
    )
    writer = with_csv_headers(records).write.options(
        maxRecordsPerFile=min(
            max(records_per_core, MIN_FILE_RECORDS), MAX_FILE_RECORDS
        ),
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    writer.csv(path, header=True, encoding=ENCODING, escape='"')


def period_index(archive: DataFrame, time_col: str, num_periods: int) -> Column:
    """Split the archive's time range into equal periods and return each row's 0-based period."""
    bounds = collect_literals(
        archive.agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
    )
    duration = elapsed_seconds(bounds["first"], bounds["last"])
    progress = zeroifnull(
        safe_divide(elapsed_seconds(bounds["first"], time_col), duration)
    )
    return least(floor(progress * num_periods), lit(num_periods - 1))


def deliver_messages(
    archive: DataFrame, inbox: str, num_deliveries: int
) -> Iterator[int]:
    """Replay archived feed messages into ``inbox`` by period, yielding each delivery's index."""
    spark = archive.sparkSession
    staging_dir = new_scratch_path(spark, "deliveries")
    indexed = archive.withColumn(
        "delivery", period_index(archive, "sent_at", num_deliveries)
    )
    indexed.write.partitionBy("delivery").parquet(staging_dir)

    fs, inbox_path = files.resolve_path(spark, inbox)
    fs.mkdirs(inbox_path)
    for index in sorted(
        map(int, files.list_partition_values(spark, staging_dir, "delivery"))
    ):
        files.move(spark, f"{staging_dir}/delivery={index}", f"{inbox}/{index}")
        yield index
