"""Validate and ingest the files in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tillbook.operators.ranking import first_per_group
from tillbook.schema import LINE_COLUMNS
from tillbook.sources import landing
from tillbook.sources.tables import write_table

LANDED = "landed"
VALIDATION_TABLE = "file_validation"
LINE_TABLE = f"{LANDED}/part=lines"
QUARANTINE_TABLE = f"{LANDED}/part=quarantine"


def get_latest_versions(receipts_df: DataFrame) -> DataFrame:
    """Return the latest receipt per file name by arrival time, breaking ties by highest file ID."""
    return first_per_group(
        receipts_df, [desc("received_at"), desc("file_id")], ["file_name"]
    )


def validate_landing(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Write and return each file's validation result, record counts and superseded flag."""
    outcome = col("outcome")
    record_outcomes = (landing.WRONG_WIDTH, landing.UNREADABLE, landing.GOOD)
    receipts_df = landing.read_receipts(spark, landing_dir)
    counts_df = (
        landing.read_records(receipts_df, landing_dir)
        .groupBy("file_id")
        .agg(
            bool_or(outcome == landing.ACCEPTED).alias("accepted"),
            count_if(outcome.isin(*record_outcomes)).alias("records"),
            *[count_if(outcome == name).alias(name) for name in record_outcomes],
        )
    )
    is_accepted = col("accepted")
    verdict = when(is_accepted, landing.ACCEPTED).when(
        ~is_accepted, landing.MISSING_COLUMNS
    )
    latest_df = get_latest_versions(receipts_df).select(
        "file_id", lit(True).alias("newest")
    )
    report_df = (
        receipts_df.join(counts_df, "file_id", "left")
        .join(latest_df, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            verdict.otherwise(landing.EMPTY).alias("verdict"),
            *[zeroifnull(name).alias(name) for name in ("records", *record_outcomes)],
            isnull("newest").alias("superseded"),
        )
    )
    return write_table(report_df, output_dir, VALIDATION_TABLE)


def ingest_landing(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Load the valid records from all files into a typed table, and return that table.

    Invalid records and skipped files are quarantined with a ``reason``. Both outputs are partitions
    of one directory that is overwritten in a single write, so reruns are idempotent.
    """
    receipts_df = landing.read_receipts(spark, landing_dir)
    empty_files_df = receipts_df.filter("size = 0").select(
        "file_id", lit(landing.EMPTY).alias("outcome")
    )
    records_df = landing.read_records(receipts_df, landing_dir, accepted_headers=False)
    is_invalid = col("outcome") != landing.GOOD
    classified_df = records_df.unionByName(
        empty_files_df, allowMissingColumns=True
    ).select(
        "file_id",
        *LINE_COLUMNS,
        when(is_invalid, col("outcome")).alias("reason"),
        when(is_invalid, col("record")).alias("record"),
        when(is_invalid, "quarantine").otherwise("lines").alias("part"),
    )
    written_df = write_table(classified_df, output_dir, LANDED, partition_by=["part"])
    return written_df.filter("part = 'lines'").select("file_id", *LINE_COLUMNS)
