"""Readers for the landing directory that receives the branches' CSV exports.

Each delivery is a directory under ``files`` containing the raw files, each with one line feed
appended. The Parquet table ``receipts`` is the manifest: it records each file's ID, original name,
arrival time and size, and locates it by delivery and content digest. A receipt is written after
its file, and files without one are ignored. Large deliveries written through Hadoop are
partitioned into ``shard=N`` directories. A packed delivery instead contains the Parquet table
``pack``, with one row per file holding its ID and raw bytes.
Each file has its own header; see :mod:`tillbook.sources.records` for how files are parsed.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    get,
    least,
    posexplode_outer,
    regexp_extract,
    sha2,
    when,
)

from tillbook.functions.columns import empty_df
from tillbook.schema import CSV_HEADERS, LINE_COLUMNS, RECEIPTS_SCHEMA, REQUIRED_COLUMNS
from tillbook.sources.files import exists, mounted_path
from tillbook.sources.raw_csv import UNREADABLE_FIELDS, cast_fields
from tillbook.sources.records import split_fields, split_records, unquote
from tillbook.sources.tables import read_if_present

# By default Spark gives a task at most 32 files, however small, and each task writes its own output.
FILES_PER_TASK, BYTES_PER_TASK = 4_096, 64 * 2**20
BYTES_PER_BATCH = 2**20

# File name template for direct writes to a mounted filesystem. Hadoop generates its own names.
STORED_NAME = "{digest}.csv"
SHARD, PACK = "shard", "pack"
_DELIVERY_IN_PATH = rf"/([^/]+)/(?:{SHARD}=[0-9]+/|{PACK}/)?[^/]+\z"
_CONTENTS = "file_id long, content binary"

# Validation outcomes for a file.
ACCEPTED = "accepted"
MISSING_COLUMNS = "missing_columns"
EMPTY = "empty"
# Validation outcomes for a record in an accepted file.
GOOD = "good"
WRONG_WIDTH = "wrong_width"
UNREADABLE = "unreadable"


def content_digest() -> Column:
    """Return the SHA-256 digest of ``content``, which links a file to its receipt."""
    return sha2("content", 256)


def estimate_task_load(size: Column) -> Column:
    """Estimate the fraction of one task's capacity used by a file of ``size`` bytes."""
    return size / BYTES_PER_TASK + 1 / FILES_PER_TASK


def read_receipts(
    spark: SparkSession, landing_dir: str, stream: bool = False
) -> DataFrame:
    """Read the receipts, one row per received file, as a batch or streaming DataFrame."""
    path = f"{landing_dir}/receipts"
    if stream:
        return spark.readStream.schema(RECEIPTS_SCHEMA).parquet(path)
    return read_if_present(spark, path, RECEIPTS_SCHEMA.toDDL())


def read_records(
    receipts: DataFrame, landing_dir: str, accepted_headers: bool = True
) -> DataFrame:
    """Parse the given files into ``file_id``, raw record, ``outcome`` and typed line columns.

    Each non-empty file also yields a header row carrying the file's validation outcome. If
    ``accepted_headers`` is false, only rejected files do. A file missing a required column yields
    no other rows. Malformed content never raises. Each file is read in full by a single task.
    """
    split_df = _read_contents(receipts, landing_dir).withColumn(
        "records", split_records("content")
    )
    records_df = (
        _parse_header(
            split_df.select("file_id", "records", get("records", 0).alias("header"))
        )
        .select("*", posexplode_outer("records").alias("place", "record"))
        .withColumn("is_header", expr("nvl(place, 0) = 0"))
        .drop("records", "place")
    )
    is_accepted = col("verdict") == ACCEPTED
    is_header = col("is_header")
    row_filter = (
        is_header | is_accepted if accepted_headers else is_header != is_accepted
    )
    return _cast_and_validate(records_df.filter(row_filter))


def _read_contents(receipts: DataFrame, landing_dir: str) -> DataFrame:
    """Read the ``file_id`` and ``content`` of each non-empty file in ``receipts``."""
    spark, receipts = receipts.sparkSession, receipts.filter("size > 0")
    folder = f"{landing_dir}/files"
    is_mounted = mounted_path(spark, folder) is not None
    total_load = F.sum(estimate_task_load(col("size")))
    deliveries = receipts.groupBy("delivery").agg(F.max("digest"), total_load).collect()
    loads_by_reader = {}
    for delivery_id, digest, task_load in deliveries:
        sample_path = f"{folder}/{delivery_id}/{STORED_NAME.format(digest=digest)}"
        if is_mounted and exists(spark, sample_path):
            reader = _read_contents_by_name
        elif exists(spark, f"{folder}/{delivery_id}/{PACK}"):
            reader = _read_packed_contents
        else:
            reader = _read_contents_by_digest
        loads_by_reader.setdefault(reader, {})[delivery_id] = task_load

    parallelism = spark.sparkContext.defaultParallelism
    content_dfs = [
        read(
            receipts,
            folder,
            list(delivery_loads),
            max(round(sum(delivery_loads.values())), parallelism),
        )
        for read, delivery_loads in loads_by_reader.items()
    ]
    return (
        reduce(DataFrame.union, content_dfs)
        if content_dfs
        else empty_df(spark, _CONTENTS)
    )


def _read_contents_by_name(
    receipts: DataFrame, folder: str, deliveries: list[str], tasks: int
) -> DataFrame:
    """Repartition the receipts and open each task's files by path, avoiding directory listings."""
    local_dir = mounted_path(receipts.sparkSession, folder)

    def read_verified_content(delivery_id: str, digest: str) -> bytes | None:
        """Return the raw bytes, or None if this file is missing or its digest does not match."""
        path = Path(local_dir, delivery_id, STORED_NAME.format(digest=digest))
        try:
            content = path.read_bytes()[:-1]
        except FileNotFoundError:
            if not path.parent.is_dir():
                raise
            return None
        return content if hashlib.sha256(content).hexdigest() == digest else None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = pa.schema({"file_id": pa.int64(), "content": pa.binary()})
        buffer, buffered_bytes = [], 0
        for receipt in (row for batch in batches for row in batch.to_pylist()):
            if content := read_verified_content(receipt["delivery"], receipt["digest"]):
                buffer.append({"file_id": receipt["file_id"], "content": content})
                buffered_bytes += len(content)
            if buffered_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    delivery_receipts_df = receipts.filter(col("delivery").isin(deliveries))
    repartitioned_df = delivery_receipts_df.select(
        "file_id", "delivery", "digest"
    ).repartition(tasks)
    return repartitioned_df.mapInArrow(read_partition, _CONTENTS)


def _read_contents_by_digest(
    receipts: DataFrame, folder: str, deliveries: list[str], tasks: int
) -> DataFrame:
    """Read entire deliveries through Hadoop and join them to receipts on delivery and digest."""
    files_df = (
        receipts.sparkSession.read.format("binaryFile")
        .load(
            [f"{folder}/{delivery_id}" for delivery_id in deliveries],
            recursiveFileLookup=True,
        )
        .select(
            regexp_extract("_metadata.file_path", _DELIVERY_IN_PATH, 1).alias(
                "delivery"
            ),
            expr("substring(content, 1, length(content) - 1) AS content"),
        )
        .coalesce(tasks)
        .withColumn("digest", content_digest())
    )
    return files_df.join(receipts, ["delivery", "digest"]).select("file_id", "content")


def _read_packed_contents(
    receipts: DataFrame, folder: str, deliveries: list[str], tasks: int
) -> DataFrame:
    """Read and repartition packed deliveries, keeping files whose digest matches their receipt.

    The shuffle hash join holds only one partition of receipts in memory per task and streams the
    file contents without sorting them.
    """
    files_df = (
        receipts.sparkSession.read.schema(_CONTENTS)
        .parquet(*[f"{folder}/{delivery_id}/{PACK}" for delivery_id in deliveries])
        .withColumn(
            "delivery", regexp_extract("_metadata.file_path", _DELIVERY_IN_PATH, 1)
        )
        .withColumn("digest", content_digest())
    )
    join_key = concat_ws("/", "delivery", "file_id", "digest").alias("key")
    repartitioned_df = files_df.select(join_key, "file_id", "content").repartition(
        tasks, "key"
    )
    delivery_receipts_df = receipts.filter(col("delivery").isin(deliveries))
    receipt_keys_df = (
        delivery_receipts_df.select(join_key)
        .repartition(tasks, "key")
        .hint("shuffle_hash")
    )
    return repartitioned_df.join(receipt_keys_df, "key", "left_semi").drop("key")


def _parse_header(files_df: DataFrame) -> DataFrame:
    """Replace ``header`` with its field count, each line column's index and a validation result."""
    column_indexes = {
        f"{column}_at": expr(f"int(array_position(names, '{CSV_HEADERS[column]}')) - 1")
        for column in LINE_COLUMNS
    }
    has_required_columns = least(*[f"{column}_at" for column in REQUIRED_COLUMNS]) >= 0
    return (
        files_df.withColumn("names", split_fields("header"))
        .withColumn("names", expr(f"transform(names, name -> {unquote('name')})"))
        .withColumns({**column_indexes, "width": F.size("names")})
        .withColumn(
            "verdict", when(has_required_columns, ACCEPTED).otherwise(MISSING_COLUMNS)
        )
        .drop("header", "names")
    )


def _cast_and_validate(records_df: DataFrame) -> DataFrame:
    fields_df = records_df.withColumn("fields", split_fields("record")).withColumns(
        {name: expr(unquote(f"get(fields, {name}_at)")) for name in LINE_COLUMNS}
    )
    outcome = expr(f"""CASE WHEN is_header THEN verdict
                 WHEN size(fields) != width THEN '{WRONG_WIDTH}'
                 WHEN {UNREADABLE_FIELDS} IS NOT NULL THEN '{UNREADABLE}'
                 ELSE '{GOOD}' END""")
    return cast_fields(fields_df).select(
        "file_id", "record", outcome.alias("outcome"), *LINE_COLUMNS
    )


def select_valid_lines(records_df: DataFrame) -> DataFrame:
    """Select ``file_id`` and the typed line columns of the valid records."""
    return records_df.filter(col("outcome") == GOOD).select("file_id", *LINE_COLUMNS)
