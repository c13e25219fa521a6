"""Streaming upsert of landed files into a line table; a re-sent file replaces its prior version."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from tillbook.functions.columns import empty_df
from tillbook.functions.measures import line_sales, total
from tillbook.jobs.ingest import get_latest_versions
from tillbook.operators.cleaning import is_clean
from tillbook.operators.joins import lookup_join
from tillbook.schema import LINE_FIELDS_DDL, RECEIPTS_SCHEMA
from tillbook.sources import files, landing
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import replace_partitions, write_table
from tillbook.streaming.job import StreamingJob
from tillbook.streaming.sinks import UpsertTable

FILES_PER_SHELF = 1_024
_SHELF = f"file_id DIV {FILES_PER_SHELF} AS shelf"


class LandingUpsert(StreamingJob):
    """Maintain a Parquet table of the valid records from the current version of each file name.

    The job consumes the receipt stream. The table is partitioned by ``shelf``, a range of
    consecutive file ids. A batch rewrites only the partitions that gain or lose a file, so its cost
    does not grow with the table. ``versions`` tracks the loaded version of each file name.
    """

    SCHEMA = f"file_id long, {LINE_FIELDS_DDL}, shelf long"

    def __init__(self, spark: SparkSession, folder: str, landing_dir: str):
        super().__init__(spark, folder)
        self.landing_dir = landing_dir
        self.versions = UpsertTable(
            spark, f"{folder}/versions", RECEIPTS_SCHEMA.toDDL(), ["file_name"]
        )

    def apply(self, receipts: DataFrame, batch_id: int) -> None:
        """Load the latest accepted version of each file name and remove superseded versions."""
        records = materialize(
            landing.read_records(receipts, self.landing_dir).drop("record")
        )
        accepted_headers = records.filter(col("outcome") == landing.ACCEPTED)
        latest_versions = get_latest_versions(
            receipts.join(accepted_headers, "file_id", "left_semi")
        )
        version = struct("received_at", "file_id")
        loaded_versions = self.versions.read(
            before=batch_id, only=receipts.select("file_name")
        )
        new_versions = materialize(
            latest_versions.join(
                loaded_versions.select("file_name", version.alias("old")),
                "file_name",
                "left",
            )
            .filter(isnull("old") | (version > col("old")))
            .withColumn("affected", array_compact(array("file_id", "old.file_id")))
        )
        affected_files = new_versions.select(explode("affected").alias("file_id"))

        partitions = [
            row.shelf for row in affected_files.selectExpr(_SHELF).distinct().collect()
        ]
        unchanged_lines = lookup_join(
            self._on_shelves(partitions), affected_files, ["file_id"], "left_anti"
        )
        new_lines = lookup_join(
            landing.select_valid_lines(records), new_versions, ["file_id"], "left_semi"
        )
        content = unchanged_lines.unionByName(new_lines.selectExpr("*", _SHELF))
        self._replace_shelves(partitions, content, batch_id)
        self.versions.upsert(new_versions, batch_id)

    def _replace_shelves(
        self, partitions: list[int], content: DataFrame, batch_id: int
    ) -> None:
        """Overwrite the partitions, staging ``content`` first so an interruption loses no data."""
        staging_dir = f"{self.folder}/staged"
        batch_dir = f"{staging_dir}/batch={batch_id}"
        if not (
            files.is_complete(self.spark, staging_dir)
            and files.exists(self.spark, batch_dir)
        ):
            # Rebalance to avoid every task writing a small file to every partition.
            rebalanced = content.hint("rebalance", "shelf")
            writer = rebalanced.withColumn("batch", lit(batch_id)).write.mode(
                "overwrite"
            )
            writer.partitionBy("batch", "shelf").parquet(staging_dir)
            files.mark_complete(self.spark, staging_dir)
        content = self.spark.read.schema(self.SCHEMA).parquet(staging_dir).drop("batch")
        replace_partitions(content, f"{self.folder}/lines", "shelf")
        written_partitions = set(
            map(int, files.list_partition_values(self.spark, batch_dir, "shelf"))
        )
        for empty_partition in set(partitions) - written_partitions:
            write_table(
                content.drop("shelf").limit(0),
                self.folder,
                f"lines/shelf={empty_partition}",
            )

    def _on_shelves(self, partitions: Iterable[int | str]) -> DataFrame:
        table_path = f"{self.folder}/lines"
        pattern = f"{table_path}/shelf={files.build_glob_alternation(partitions)}"
        if files.has_glob_match(self.spark, pattern):
            return (
                self.spark.read.schema(self.SCHEMA)
                .option("basePath", table_path)
                .parquet(pattern)
            )
        return empty_df(self.spark, self.SCHEMA)

    def lines(self) -> DataFrame:
        """Return the stored lines, each with its ``file_id``."""
        partitions = files.list_partition_values(
            self.spark, f"{self.folder}/lines", "shelf"
        )
        return self._on_shelves(partitions).drop("shelf")

    def result(self) -> DataFrame:
        file_metrics = (
            self.lines()
            .groupBy("file_id")
            .agg(
                count("*").alias("stored_lines"),
                total(line_sales(), is_clean()).alias("sales"),
            )
        )
        metric_columns = [
            zeroifnull(name).alias(name) for name in ("stored_lines", "sales")
        ]
        loaded_versions = self.versions.read().join(file_metrics, "file_id", "left")
        return loaded_versions.select("file_name", "file_id", *metric_columns)
