"""Jobs that write historical snapshot, status and summary tables."""

from pyspark.sql import DataFrame

from tillbook.operators import retention, sketches, snapshots
from tillbook.sources import files
from tillbook.sources.tables import replace_partitions, write_table

SNAPSHOT_TABLE = "monthly_scores"
STATUS_TABLE = "status_history"
SUMMARY_TABLE = "market_summaries"


def backfill_monthly_scores(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Backfill missing monthly snapshots of customer scores and return the full table.

    Each month is a partition that is marked complete after its files are written, so a rerun
    recomputes only the months that an interrupted run left missing or incomplete. The latest month
    may still receive lines, so it stays unmarked and is overwritten on every run.
    """
    spark = lines_df.sparkSession
    table_path = f"{output_dir}/{SNAPSHOT_TABLE}"
    existing_months = files.list_partition_values(spark, table_path, "month")
    complete_months = {
        month
        for month in existing_months
        if files.is_complete(spark, f"{table_path}/month={month}")
    }

    scores_df = snapshots.compute_monthly_scores(lines_df, skip_months=complete_months)
    replace_partitions(scores_df.hint("rebalance", "month"), table_path, "month")
    for month in sorted(files.list_partition_values(spark, table_path, "month"))[:-1]:
        files.mark_complete(spark, f"{table_path}/month={month}")
    return (
        spark.read.schema(scores_df.schema)
        .parquet(table_path)
        .select(*scores_df.columns)
    )


def store_status_history(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite and return the table of each customer's active and churned periods."""
    return write_table(retention.status_history(lines_df), output_dir, STATUS_TABLE)


def store_market_summaries(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite and return the compact per-month, per-country summaries used for roll-ups."""
    return write_table(
        sketches.build_market_summaries(lines_df), output_dir, SUMMARY_TABLE
    )
