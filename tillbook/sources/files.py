"""Filesystem helpers that work on any storage Hadoop is configured for."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for ``path``, or None if it is not on a local or mounted filesystem."""
    fs, hadoop_path = resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    fs, source_path = resolve_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, resolve_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/_SUCCESS")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a ``_SUCCESS`` marker in ``folder``."""
    fs, marker_path = resolve_path(spark, f"{folder}/_SUCCESS")
    fs.createNewFile(marker_path)


def build_glob_alternation(names: Iterable[object]) -> str:
    """Build a ``{a,b}`` glob fragment that matches any of ``names``."""
    return "{" + ",".join(map(str, names)) + "}"


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, glob_path = resolve_path(spark, pattern)
    return bool(fs.globStatus(glob_path))


def list_partition_values(spark: SparkSession, table: str, column: str) -> list[str]:
    """List the values of the ``column=value`` partition directories directly under ``table``."""
    fs, pattern = resolve_path(spark, f"{table}/{column}=*")
    return [
        status.getPath().getName().partition("=")[2]
        for status in fs.globStatus(pattern)
    ]


def read_first_line(spark: SparkSession, path: str) -> bytes:
    """Read a file's bytes up to the first line feed, decompressing if needed."""

    def get_hadoop_class(name: str):
        return getattr(spark._jvm, f"org.apache.hadoop.{name}")

    fs, hadoop_path = resolve_path(spark, path)
    codec = get_hadoop_class("io.compress.CompressionCodecFactory")(
        fs.getConf()
    ).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    line = get_hadoop_class("io.Text")()
    try:
        stream = codec.createInputStream(stream) if codec else stream
        get_hadoop_class("util.LineReader")(stream, b"\n").readLine(line)
    finally:
        stream.close()
    return bytes(line.copyBytes())
