"""Append and upsert Parquet sinks that give ``foreachBatch`` exactly-once semantics.

Spark may replay a batch after a failure. In both sinks a batch writes only to directories named
``batch=<id>`` and reads only those of earlier batches, so replays are idempotent: they write the
same rows to the same path.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, desc, expr, lit
from pyspark.sql.types import StructType

from tillbook.functions.columns import empty_df
from tillbook.operators.ranking import first_per_group
from tillbook.sources import files
from tillbook.sources.tables import replace_partitions

# Batch id reserved for a table's initial load. Streaming batch ids start at 0.
HISTORY_BATCH = -1
# Number of days per shard in a table sharded by time.
SHARD_DAYS = 28
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Maps a parent directory to the ids of the batches stored under it.
_BatchIdsByPartition = dict[str, list[int]]


@dataclass(frozen=True)
class _BatchTable:
    spark: SparkSession
    path: str
    schema: str

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).names

    def _scan(self, *paths: str) -> DataFrame:
        schema = f"{self.schema}, batch long"
        if not paths:
            return empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))


@dataclass(frozen=True)
class AppendTable(_BatchTable):
    """An append-only table, optionally partitioned by the ``partition_by`` columns."""

    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Return all rows, each with the ``batch`` that wrote it."""
        return (
            self._scan(self.path)
            if files.exists(self.spark, self.path)
            else self._scan()
        )

    def append(self, df: DataFrame, batch_id: int, sort_by: Sequence[str] = ()) -> None:
        """Write a batch's rows. Partitions with no rows in the batch are left untouched."""
        if self.partition_by:
            partition_columns = (*self.partition_by, "batch")
            batch_df = self._conform(df).withColumn("batch", lit(batch_id))
            replace_partitions(
                batch_df.sortWithinPartitions(*partition_columns, *sort_by),
                self.path,
                *partition_columns,
            )
        else:
            sorted_df = df.sortWithinPartitions(*sort_by) if sort_by else df
            self._conform(sorted_df).write.mode("overwrite").parquet(
                self._folder(batch_id)
            )
            files.mark_complete(self.spark, self._folder(batch_id))

    def append_new(
        self, df: DataFrame, keys: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Append one row per key not stored by an earlier batch, and return the rows written.

        This deduplicates without a watermark or streaming state. Rows with the same key must be
        identical. Only the batch's own partitions are scanned. Files are sorted by the first key
        column, so Parquet skips pages outside the batch's range for that column.
        """
        df = self._conform(df)
        partition_ranges = (
            df.groupBy(*self.partition_by)
            .agg(F.min(keys[0]).alias("lowest"), F.max(keys[0]).alias("highest"))
            .filter("lowest IS NOT NULL")
            .select(self._partition_folder().alias("folder"), "lowest", "highest")
            .collect()
        )

        new_rows = df.distinct()
        if existing_paths := self._existing(part.folder for part in partition_ranges):
            min_key = min(p.lowest for p in partition_ranges)
            max_key = max(p.highest for p in partition_ranges)
            candidates = self._scan(*existing_paths).filter(f"batch < {batch_id:d}")
            candidates = candidates.filter(col(keys[0]).between(min_key, max_key))
            # Keep the batch on the right so Spark can broadcast it and avoid shuffling the table.
            existing_keys = candidates.join(
                df.select(*keys).distinct(), list(keys), "left_semi"
            ).select(*keys)
            new_rows = new_rows.join(existing_keys, list(keys), "left_anti")
        self.append(new_rows, batch_id, sort_by=keys[:1])
        written_paths = self._existing(
            f"{part.folder}/batch={batch_id}" for part in partition_ranges
        )
        return self._scan(*written_paths).drop("batch")

    def _partition_folder(self) -> Column:
        """Build each row's partition path. Only valid for values needing no escaping, like dates."""
        segments = [
            expr(f"'{name}=' || nvl(string({name}), '{_NULL_PARTITION}')")
            for name in self.partition_by
        ]
        return concat_ws("/", lit(self.path), *segments)

    def _existing(self, paths: Iterable[str]) -> list[str]:
        return [path for path in paths if files.exists(self.spark, path)]


@dataclass(frozen=True)
class ScanRange:
    """Scan bounds for a sharded table: the shards and an inclusive range of the first key column."""

    shards: Sequence[int]
    lowest: int
    highest: int


@dataclass(frozen=True)
class UpsertTable(_BatchTable):
    """A merge-on-read table with one row per key; each batch writes only the rows it changed.

    ``shard`` is an integer SQL expression determined by the key, and requires the first key column
    to be an integer too. When set, rows are partitioned by shard and sorted, so a lookup reads only
    the shards for its keys and, within those, only the pages in its range of the first key column.

    Every ``fan_in`` batches are compacted into one directory under ``_compacted``, every ``fan_in``
    of those are compacted again, and so on. Readers thus open few directories, rows are rewritten
    only a few times, and the initial load never is. Superseded directories are not read again.
    """

    keys: Sequence[str]
    shard: str | None = None
    fan_in: int = 8

    def _span(self, batch_id: int) -> int:
        """Return the number of batches, ending with this one, to compact once it is written."""
        span = 1
        while batch_id >= 0 and (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _root(self, batch_id: int) -> str:
        return f"{self.path}/_compacted" if self._span(batch_id) > 1 else self.path

    def _live_batches(self, before: int | None, since: int) -> _BatchIdsByPartition:
        """Return the ids of the batches whose directories together cover ``[since, before)``."""
        if before is None:
            stored_ids = map(
                int, files.list_partition_values(self.spark, self.path, "batch")
            )
            before = max(stored_ids, default=HISTORY_BATCH) + 1
        live_batches, batch_id = {}, before - 1
        while batch_id >= since:
            if files.is_complete(
                self.spark, f"{self._root(batch_id)}/batch={batch_id}"
            ):
                live_batches.setdefault(self._root(batch_id), []).append(batch_id)
                batch_id -= self._span(batch_id)
            else:
                batch_id -= 1
        return live_batches

    def _scan_batches(
        self, batches: _BatchIdsByPartition, scan_range: ScanRange | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, batch long")
        df = self._scan()
        shard_glob = (
            f"/shard={files.build_glob_alternation(scan_range.shards)}"
            if scan_range
            else ""
        )
        for root, batch_ids in batches.items():
            pattern = (
                f"{root}/batch={files.build_glob_alternation(batch_ids)}{shard_glob}"
            )
            if files.has_glob_match(self.spark, pattern):
                df = df.union(
                    reader.option("basePath", root).parquet(pattern).drop("shard")
                )
        if scan_range:
            df = df.filter(
                col(self.keys[0]).between(scan_range.lowest, scan_range.highest)
            )
        return df

    def _reach_of(self, df: DataFrame) -> ScanRange | None:
        if not self.shard:
            return None
        shards = collect_set(expr(self.shard))
        first_key = self.keys[0]
        return ScanRange(*df.agg(shards, F.min(first_key), F.max(first_key)).first())

    def _versions_of(
        self, batches: _BatchIdsByPartition, only: DataFrame | ScanRange | None
    ) -> DataFrame:
        if not batches:
            return self._scan()
        if not isinstance(only, DataFrame):
            return self._scan_batches(batches, only)
        candidates = self._scan_batches(batches, self._reach_of(only))
        return candidates.join(only.distinct(), only.columns, "left_semi")

    def read(
        self, before: int | None = None, only: DataFrame | ScanRange | None = None
    ) -> DataFrame:
        """Return the current rows, or the snapshot just prior to batch ``before``.

        A DataFrame passed as ``only`` restricts the result to matching rows. Its columns must be
        immutable per key and, in a sharded table, include the first key and determine the shard.
        A :class:`ScanRange` restricts the result to the rows within that range.
        """
        batches = self._live_batches(before, HISTORY_BATCH)
        df = self._versions_of(batches, only)
        if sum(map(len, batches.values())) > 1:
            df = first_per_group(df, [desc("batch")], self.keys)
        return df.select(*self.columns)

    def upsert(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Insert or replace the given rows, whose keys must not be null; return those written."""
        self._store(updates, self._folder(batch_id))
        written_rows = self._scan_batches({self.path: [batch_id]})
        if (span := self._span(batch_id)) > 1:
            previous_rows = self._scan_batches(
                self._live_batches(batch_id, batch_id - span + 1)
            )
            latest_rows = first_per_group(
                previous_rows.unionByName(written_rows), [desc("batch")], self.keys
            )
            self._store(latest_rows, f"{self._root(batch_id)}/batch={batch_id}")
        return written_rows.drop("batch")

    def insert_new(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Insert one row per key not stored by an earlier batch, and return the rows written.

        ``df`` is evaluated several times. Rows with the same key must be identical.
        """
        df = self._conform(df)
        existing_rows = self._versions_of(
            self._live_batches(batch_id, HISTORY_BATCH), df[list(self.keys)]
        )
        return self.upsert(
            df.distinct().join(existing_rows, list(self.keys), "left_anti"), batch_id
        )

    def _store(self, df: DataFrame, path: str) -> None:
        df, partition_columns = self._conform(df), []
        if self.shard:
            rebalanced = df.withColumn("shard", expr(self.shard)).hint(
                "rebalance", "shard"
            )
            df = rebalanced.sortWithinPartitions("shard", self.keys[0])
            partition_columns = ["shard"]
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(path, partitionBy=partition_columns)
        files.mark_complete(self.spark, path)
