"""Skew-aware helpers for joining lookup tables and aggregates to a large table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.tasks import estimate_task_count
from tillbook.sources.scratch import materialize, get_size_in_bytes

# A key is hot if it has at least this share of the rows, so there are at most 1,000 hot keys.
HOT_KEY_SHARE = 0.001
HOT_KEY_SAMPLE_FRACTION = 0.01
MAX_SALTS = 2_000

# A packed entry takes 8 bytes for the key, 1 for its label code and about 3 of bucket row overhead.
KEYS_PER_BUCKET = 32
BYTES_PER_PACKED_KEY = 12
MAX_LABEL_SETS = 127
# The broadcast threshold applies to on-disk size, which expands many times over in a hash table.
# A packed lookup is measured by in-memory size, so it may use this multiple of the threshold.
MEMORY_PER_STORED_BYTE = 16
_LABEL_TYPES = {"string", "boolean", "int", "bigint"}


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a stored table is within the session's ``autoBroadcastJoinThreshold``."""
    return get_size_in_bytes(df) <= _get_broadcast_threshold(df)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may be heavily skewed, to a materialized table with few rows per key.

    A lookup that is small on disk is broadcast. Otherwise both sides are shuffled, with hot keys
    salted across tasks and their lookup rows replicated for each salt. Sampling is only used to
    detect hot keys and choose the task count; every row is joined. ``how`` must be an inner or a
    left join type.
    If ``df`` is expensive to compute, pass a cheaper table as ``skewed_like`` to sample instead.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)

    key_hash = xxhash64(
        *[col(name).cast(lookup.schema[name].dataType) for name in keys]
    )
    sample_source = df if skewed_like is None else skewed_like
    num_rows, hot_keys = _estimate_size_and_hot_keys(
        sample_source.select(key_hash.alias("key"))
    )
    is_hot = key_hash.isin(hot_keys)
    num_tasks = estimate_task_count(df.sparkSession, num_rows)
    num_salts = min(max(num_tasks, get_shuffle_partitions(df)), MAX_SALTS)
    # Salting by partition ID spreads even identical rows and is stable across task retries.
    salted = df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    replicated = lookup.withColumn("_salt", explode(salt_values))
    if num_tasks > get_shuffle_partitions(df):
        salted, replicated = (
            side.repartition(num_tasks, *keys, "_salt") for side in (salted, replicated)
        )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _estimate_size_and_hot_keys(keys: DataFrame) -> tuple[float, list[int]]:
    """Estimate the row count and the hot values of ``key`` from a sample."""
    counts = keys.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).rollup("key").count()
    top_counts = dict(counts.orderBy(desc("count")).take(round(1 / HOT_KEY_SHARE) + 1))
    sample_size = top_counts.pop(None, 0)
    hot_keys = [
        key for key, count in top_counts.items() if count >= sample_size * HOT_KEY_SHARE
    ]
    return sample_size / HOT_KEY_SAMPLE_FRACTION, hot_keys


def label_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join a materialized table that maps each ID to a low-cardinality set of labels.

    A lookup too large to broadcast as rows is packed into arrays, with each ID's labels
    dictionary-encoded as one byte, so that ``df`` still needs no shuffle. Falls back to a shuffled
    :func:`lookup_join` only if the lookup cannot be packed or is too large even when packed.
    """
    packing = (
        not fits_broadcast(lookup)
        and (key, "bigint") in df.dtypes
        and _pack_lookup(lookup, key)
    )
    if not packing:
        return lookup_join(df, lookup, [key], "left")
    packed, bucket, codebook = packing
    code = get("_codes", array_position("_keys", col(key)).cast("int") - 1)
    labels = {name: get(codebook, code)[name] for name in lookup.drop(key).columns}
    joined = df.withColumn("_bucket", bucket).join(broadcast(packed), "_bucket", "left")
    return joined.withColumns(labels).drop(*packed.columns)


def _pack_lookup(
    lookup: DataFrame, key: str
) -> tuple[DataFrame, Column, Column] | None:
    """Pack a lookup into one row of ``_keys`` and ``_codes`` arrays per ``_bucket``.

    Returns the packed table, the bucket expression and an array of labels indexed by code, or None
    if the keys have duplicates or exceed the memory budget, or the label cardinality is too high.
    """
    labels = lookup.drop(key)
    keyed_df = lookup.filter(isnotnull(key))
    max_keys = (
        _get_broadcast_threshold(lookup)
        * MEMORY_PER_STORED_BYTE
        // BYTES_PER_PACKED_KEY
    )
    types_supported = (key, "bigint") in lookup.dtypes and {
        t for _, t in labels.dtypes
    } <= _LABEL_TYPES
    if not (
        types_supported
        and max_keys > 0
        and 0 < (num_keys := keyed_df.count()) <= max_keys
    ):
        return None
    label_sets = labels.distinct().take(MAX_LABEL_SETS + 1)
    if len(label_sets) > MAX_LABEL_SETS:
        return None

    codebook = array(
        [struct(*map(lit, values)).cast(labels.schema) for values in label_sets]
    )
    code = (array_position(codebook, struct(*labels.columns)) - 1).cast("tinyint")
    bucket = pmod(xxhash64(key), lit(num_keys // KEYS_PER_BUCKET + 1))
    packed = materialize(
        keyed_df.groupBy(bucket.alias("_bucket"))
        .agg(
            collect_list(struct(col(key).alias("key"), code.alias("code"))).alias(
                "entries"
            )
        )
        .selectExpr("_bucket", "entries.key AS _keys", "entries.code AS _codes")
    )
    buckets_with_duplicates = packed.filter(
        "size(array_distinct(_keys)) < size(_keys)"
    ).count()
    return None if buckets_with_duplicates else (packed, bucket, codebook)


def collect_literals(summary: DataFrame) -> dict[str, Column]:
    """Eagerly evaluate a one-row aggregate and return its values as literals.

    Values are collected as strings so that timestamps avoid time zone conversion and can fall
    outside Python's year range.
    """
    string_casts = [
        f"CAST({name} AS {'ARRAY<STRING>' if dtype.startswith('array') else 'STRING'})"
        for name, dtype in summary.dtypes
    ]
    (row,) = summary.selectExpr(*string_casts).collect()
    return {
        name: lit(value).cast(dtype)
        for (name, dtype), value in zip(summary.dtypes, row)
    }


def collect_literal(df: DataFrame, aggregate: Column) -> Column:
    """Eagerly evaluate one aggregate over all of ``df`` and return it as a literal."""
    return collect_literals(df.agg(aggregate.alias("value")))["value"]


def with_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``summary``, an aggregate grouped by ``by``, to the rows of each group.

    The summary is computed once, so every task and every retry sees the same values. Rows whose
    group key is null match no group and get nulls.
    """
    if not by:
        return df.withColumns(collect_literals(summary))
    return lookup_join(df, materialize(summary), by, "left")
