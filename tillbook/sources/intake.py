"""Ingest received files into a landing directory; see :mod:`tillbook.sources.landing`."""

import math
import uuid
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    replace,
    url_decode,
    xxhash64,
    zeroifnull,
)

from tillbook.functions.dates import to_utc_ntz
from tillbook.operators.joins import collect_literal
from tillbook.operators.ranking import with_rank
from tillbook.schema import RECEIPTS_SCHEMA
from tillbook.sources import files
from tillbook.sources.landing import (
    PACK,
    SHARD,
    STORED_NAME,
    content_digest,
    read_receipts,
    estimate_task_load,
)

FILES_PER_SHARD = 128
# Each row holds an entire file, so keep row groups small and check their size after every row.
_PACKED_WRITE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def deliver_files(archive: DataFrame, landing_dir: str, packed: bool = False) -> None:
    """Write files to a landing directory from the executors, then append their receipts.

    ``archive`` has one row per file: ``file_id``, ``file_name``, ``received_at`` and ``content``.
    Each call writes to its own directory, so an interrupted write cannot corrupt other deliveries.
    A ``packed`` delivery stores the same bytes as rows of a Parquet table. Its files cannot be
    opened individually, but it avoids the per-file create, rename and open overhead.
    """
    delivery_id = uuid.uuid4().hex
    write_contents = _write_packed_table if packed else _write_content_files
    write_contents(archive, f"{landing_dir}/files/{delivery_id}")

    size = octet_length("content").cast("long")
    metadata_columns = {
        "size": size,
        "delivery": lit(delivery_id),
        "digest": content_digest(),
    }
    receipts = archive.withColumns(metadata_columns).select(*RECEIPTS_SCHEMA.names)
    receipts.write.mode("append").parquet(f"{landing_dir}/receipts")


def _write_packed_table(archive: DataFrame, folder: str) -> None:
    """Write each ``file_id`` and its raw ``content`` to a Parquet table in a new directory."""
    archive.select("file_id", "content").write.options(**_PACKED_WRITE_OPTIONS).parquet(
        f"{folder}/{PACK}"
    )


def _write_content_files(archive: DataFrame, folder: str) -> None:
    """Write each distinct ``content``, plus a line feed, to its own file in a new directory.

    On a mounted filesystem, tasks write directly. Hadoop would add a checksum file for each file,
    spawn a process to set permissions on both, and rename them sequentially on the driver.
    """
    local_dir = files.mounted_path(archive.sparkSession, folder)
    if local_dir is None:
        _write_through_hadoop(archive, folder)
        return

    def write_partition(rows: Iterator[Row]) -> None:
        Path(local_dir).mkdir(parents=True, exist_ok=True)
        # Readers skip underscore-prefixed names, so they never see a failed task's partial file.
        temp_path = Path(local_dir, f"_{uuid.uuid4().hex}")
        for digest, content in rows:
            temp_path.write_bytes(content + b"\n")
            temp_path.replace(f"{local_dir}/{STORED_NAME.format(digest=digest)}")

    archive.filter("content IS NOT NULL").select(
        content_digest(), "content"
    ).foreachPartition(write_partition)


def _write_through_hadoop(archive: DataFrame, folder: str) -> None:
    """Write the files to any Hadoop-compatible storage, sharding large deliveries.

    A shard is a directory written by one task. Hadoop commits it with a single rename instead of
    one per file, and Spark parallelizes the listing of many directories across the executors.
    """
    total_load = F.sum(estimate_task_load(octet_length("content")))
    num_files, num_tasks = archive.agg(count("content"), zeroifnull(total_load)).first()
    num_tasks = max(
        round(num_tasks), archive.sparkSession.sparkContext.defaultParallelism
    )
    num_shards = math.ceil(num_files / FILES_PER_SHARD)
    contents_df = archive.select(col("content").cast("string"))
    if num_shards > 1:
        sharded_df = contents_df.withColumn(
            SHARD, pmod(xxhash64("content"), lit(num_shards))
        )
        writer = (
            sharded_df.repartition(num_tasks, SHARD).distinct().write.partitionBy(SHARD)
        )
    else:
        writer = contents_df.distinct().write
    writer.option("maxRecordsPerFile", 1).text(folder, compression="none", lineSep="\n")


def ingest_folder(spark: SparkSession, source_dir: str, landing_dir: str) -> None:
    """Copy new and modified files from ``source_dir`` to a landing directory, assigning file IDs.

    A file's ``received_at`` is its modification time in UTC. Spark does not list empty files.
    """
    source_df = spark.read.format("binaryFile").load(source_dir)
    source_df = source_df.select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        to_utc_ntz("modificationTime").alias("received_at"),
        "content",
    )
    receipts = read_receipts(spark, landing_dir)
    key_columns = ["received_at", "file_name"]
    file_id = col("rank") + collect_literal(receipts, zeroifnull(F.max("file_id")))
    new_files_df = with_rank(
        source_df.join(receipts, key_columns, "left_anti"), key_columns
    )
    deliver_files(new_files_df.withColumn("file_id", file_id), landing_dir)
