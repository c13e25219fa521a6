"""Read the shop's Parquet tables with explicit schemas and write result tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook import schema
from tillbook.functions.columns import empty_df
from tillbook.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, uncleaned history, with one row per invoice line."""
    return spark.read.schema(schema.INVOICE_LINES_SCHEMA).parquet(
        table_path(data_dir, "invoice_lines")
    )


def line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live feed archive, with one row per message delivery."""
    return spark.read.schema(schema.LINE_FEED_SCHEMA).parquet(
        table_path(data_dir, "line_feed")
    )


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy shop system's archived export as numbered records with untyped fields."""
    return spark.read.schema(schema.CSV_LINES_SCHEMA).parquet(
        table_path(data_dir, "csv_lines")
    )


def csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived branch exports, with one row per received file and its binary content."""
    return spark.read.schema(schema.CSV_FILES_SCHEMA).parquet(
        table_path(data_dir, "csv_files")
    )


def frame_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the other storefront's six-column dump, which stores IDs and prices as doubles."""
    return spark.read.schema(schema.FRAME_LINES_SCHEMA).parquet(
        table_path(data_dir, "frame_lines")
    )


def read_if_present(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read a Parquet table with the given schema, or return an empty DataFrame if it is missing."""
    if not files.exists(spark, path):
        return empty_df(spark, schema_ddl)
    return spark.read.schema(schema_ddl).parquet(path)


def write_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table ``name`` under ``output_dir`` and read it back."""
    path = f"{output_dir}/{name}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite the partitions present in ``df``, leaving all others unchanged.

    Files are staged separately and moved into place on job commit, so a later run cannot pick up
    partial output from an interrupted one.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(path)
