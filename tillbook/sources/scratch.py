"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A result that is read more than once is written there as Parquet. Unlike a cache it outlives any
executor, it cuts the lineage of loops, and it gives Spark a measured size to plan joins with.
Each process works in a folder of its own making, which goes away when the application ends.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import files

_process_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = f"file:{tempfile.mkdtemp(prefix='tillbook-')}"
    fs, hadoop_path = files.resolve_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _get_process_folder(spark: SparkSession) -> str:
    shared_dir = shared_folder(spark)
    if shared_dir not in _process_folders:
        fs, hadoop_path = files.resolve_path(
            spark, f"{shared_dir}/tillbook-{uuid.uuid4().hex}"
        )
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _process_folders[shared_dir] = fs.makeQualified(hadoop_path).toString()
    return _process_folders[shared_dir]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_scope_folder.get() or _get_process_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit so streaming jobs do not accumulate them."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = files.resolve_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def loop_scope(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Clean up a loop's intermediate tables. Call the yielded function to start each iteration.

    An iteration may read the previous iteration's tables; older ones are deleted. The final
    iteration's tables remain available after the block exits.
    """
    loop_dir = new_scratch_path(spark, "loop")
    token = _scope_folder.set(f"{loop_dir}/0")
    iteration = 0

    def delete_previous_iteration() -> None:
        fs, hadoop_path = files.resolve_path(spark, f"{loop_dir}/{iteration - 1}")
        fs.delete(hadoop_path, True)

    def start_iteration() -> None:
        nonlocal iteration
        delete_previous_iteration()
        iteration += 1
        _scope_folder.set(f"{loop_dir}/{iteration}")

    try:
        yield start_iteration
    finally:
        _scope_folder.reset(token)
        delete_previous_iteration()


def get_size_in_bytes(rows: DataFrame) -> int:
    """Return Spark's file-based size estimate for a stored table or a projection of one."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
