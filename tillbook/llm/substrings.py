"""Substring deduplication by iteratively doubling the window length.

A window of words can only be repeated if all shorter windows inside it are. Each level therefore
keeps only the passages made up of repeated windows, and the next level searches those for repeated
windows of twice the length, until no candidates remain. Only the first level scans the whole
corpus. The approach is based on Karp, Miller and Rosenberg (1972).

Within a level, passages are hash-partitioned into blocks. Each block deduplicates its windows
locally and sends one packed record per distinct window to its hash bucket, so even a window present
in every document shuffles only one record per block. The bucket responds with two bits per record:
whether the window also occurs in another block, and whether another block has an earlier occurrence.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.functions.columns import alias_columns
from tillbook.llm.arrays import (
    CHUNK_BYTES,
    sizes_to_offsets,
    from_byte_buffer,
    concat_ranges,
    to_byte_buffer,
    iter_chunks,
    split_words,
    segment_sums,
    window_hashes,
)
from tillbook.llm.documents import (
    document_key,
    join_annotations,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from tillbook.operators.joins import get_shuffle_partitions
from tillbook.sources.scratch import loop_scope, materialize

WINDOW_WORDS = 20
BLOCK_BYTES = 3 << 20
BYTES_PER_WORD = 6
PASSAGES_SCHEMA = (
    "id long, text_hash long, start int, words int, removed boolean, passage string"
)
MESSAGES_SCHEMA = "sender int, bucket int, packed binary"

# Below the window length, a false positive only adds a candidate for the next level, so 32 hash
# bits on top of the bucketing bits are enough. Removal decisions use a 128-bit hash.
_PREFILTER_DTYPE = np.dtype([("hash", "<u4")])
_DEDUP_DTYPE = np.dtype(
    [("hash", "<u8"), ("second_hash", "<u8"), ("id", "<i8"), ("start", "<i4")]
)
_REPEAT_LENGTH_DTYPE = np.dtype([("hash", "<u8")])
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class _WindowGroups:
    """Windows grouped by content, with group ids assigned in hash order."""

    group: np.ndarray
    earliest: np.ndarray
    repeated: np.ndarray
    later: np.ndarray


def _sort_by_hash(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort windows by hash, and a mask of group starts in that order."""
    order = np.argsort(hashes[0])
    hash_changes = [np.diff(lane[order]) != 0 for lane in hashes]
    # A multi-key sort is much slower and is only needed when the first hash has collisions.
    if (hash_changes[-1] > hash_changes[0]).any():
        order = np.lexsort(hashes[::-1])
        hash_changes = [np.diff(lane[order]) != 0 for lane in hashes]
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = hash_changes[0] | hash_changes[-1]
    return order, is_group_start


def _group_windows(windows: dict[str, np.ndarray]) -> _WindowGroups:
    """Group windows by hash. Without ``id`` and ``start``, no window is flagged as ``later``."""
    columns = list(windows.values())
    order, is_group_start = _sort_by_hash(columns[:2])
    group_ids = np.empty(len(order), np.intp)
    group_ids[order] = np.cumsum(is_group_start) - 1
    earliest_indices = order[is_group_start]
    is_later = np.zeros(len(order), bool)
    for sort_key in columns[2:]:
        group_min = sort_key[earliest_indices]
        np.minimum.at(group_min, group_ids[~is_later], sort_key[~is_later])
        is_later |= sort_key != group_min[group_ids]
        earliest_indices[group_ids[~is_later]] = np.flatnonzero(~is_later)
    is_repeated = np.zeros(len(order), bool)
    is_repeated[order[~(is_group_start & np.roll(is_group_start, -1))]] = True
    return _WindowGroups(group_ids, earliest_indices, is_repeated, is_later)


def _find_consecutive_runs(
    word_indices: np.ndarray, word_to_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive word indices within a text."""
    is_boundary = np.ones(len(word_indices) + 1, bool)
    is_boundary[1:-1] = (np.diff(word_indices) != 1) | (
        np.diff(word_to_text[word_indices]) != 0
    )
    return word_indices[is_boundary[:-1]], word_indices[is_boundary[1:]]


class _WindowBlock:
    """Fixed-length sliding windows over a block of passages."""

    def __init__(self, passages: pa.Table, length: int, record_dtype: np.dtype):
        self.passages, self.length = passages, length
        self.words = split_words(passages["passage"].combine_chunks())
        self.owners = self.words.owners
        self.starts = self.words.window_starts(length)
        lanes = self.words.hashes(lanes=2 if record_dtype == _DEDUP_DTYPE else 1)
        columns = [window_hashes(lane, length)[self.starts] for lane in lanes]
        if record_dtype == _DEDUP_DTYPE:
            columns += [
                self._of_passage("id", self.starts),
                self._in_document(self.starts),
            ]
        self.windows = dict(zip(record_dtype.names, columns))
        self.equal = _group_windows(self.windows)

    def _of_passage(self, column: str, word_indices: np.ndarray) -> np.ndarray:
        return self.passages[column].to_numpy()[self.owners[word_indices]]

    def _in_document(self, word_indices: np.ndarray) -> np.ndarray:
        offsets_in_passage = word_indices - self.words.bounds[self.owners[word_indices]]
        return (self._of_passage("start", word_indices) + offsets_in_passage).astype(
            np.int32
        )

    def buckets(self, num_buckets: int) -> np.ndarray:
        """Return the hash bucket of each window group, non-decreasing in group id."""
        high_bits = self.windows["hash"][self.equal.earliest] >> np.uint64(32)
        return (high_bits * np.uint64(num_buckets) >> np.uint64(32)).astype(np.int32)

    def covered(
        self, window_mask: np.ndarray, removed: bool, min_text_words: float
    ) -> pa.Table:
        """Merge consecutive selected windows into passages.

        Passages shorter than ``min_text_words`` are returned with empty text.
        """
        run_first, run_last = _find_consecutive_runs(
            self.starts[window_mask], self.owners
        )
        word_counts = run_last - run_first + self.length
        byte_starts = self.words.byte_starts[run_first]
        byte_ends = np.where(
            word_counts >= min_text_words,
            self.words.byte_ends[run_first + word_counts - 1],
            byte_starts,
        )
        data = self.words.data.tobytes()
        texts = pa.array(
            [
                data[start:end]
                for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
            ],
            pa.binary(),
        )
        return pa.table(
            {
                "id": self._of_passage("id", run_first),
                "text_hash": self._of_passage("text_hash", run_first),
                "start": self._in_document(run_first),
                "words": word_counts.astype(np.int32),
                "removed": np.full(len(run_first), removed),
                "passage": texts.cast(pa.string()),
            }
        )


def _find_repeated_passages(
    passages: DataFrame,
    length: int,
    next_length: float,
    record_dtype: np.dtype,
    num_blocks: int,
) -> DataFrame:
    """Run one level: find spans of ``passages`` where every ``length``-word window is repeated.

    Spans shorter than ``next_length`` are returned with empty text. If ``record_dtype`` includes
    window positions, spans of windows with an earlier occurrence are also returned, flagged as
    ``removed``.
    """

    def build_requests(block_rows: pa.Table) -> pa.Table:
        block = _WindowBlock(block_rows, length, record_dtype)
        records = np.empty(len(block.equal.earliest), record_dtype)
        for name, values in block.windows.items():
            records[name] = values[block.equal.earliest]
        buckets, sizes = np.unique(block.buckets(num_blocks), return_counts=True)
        packed = from_byte_buffer(
            records.view(np.uint8), sizes_to_offsets(sizes) * record_dtype.itemsize
        )
        sender = pa.repeat(block_rows["block"][0], len(buckets))
        return pa.table(
            {"sender": sender, "bucket": buckets, "packed": packed.cast(pa.binary())}
        )

    def flag_duplicates(requests: pa.Table) -> pa.Table:
        data, offsets = to_byte_buffer(requests["packed"].combine_chunks())
        groups = _group_windows(
            {name: data.view(record_dtype)[name] for name in record_dtype.names}
        )
        sizes = np.diff(offsets) // record_dtype.itemsize
        # Responses are byte-aligned, with the flags for four records packed into each byte.
        response_offsets = sizes_to_offsets((sizes + 3) // 4)
        flags = np.zeros((4 * response_offsets[-1], 2), bool)
        flags[concat_ranges(4 * response_offsets[:-1], sizes)] = np.column_stack(
            [groups.repeated, groups.later]
        )
        response_bytes = np.packbits(flags)
        packed = from_byte_buffer(response_bytes, response_offsets).cast(pa.binary())
        responses = requests.drop_columns("packed").append_column("packed", packed)
        return responses.filter(segment_sums(response_bytes, response_offsets) > 0)

    def merge_responses(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _WindowBlock(block_rows, length, record_dtype)
        groups = block.equal
        buckets = block.buckets(num_blocks)
        cross_block_flags = np.zeros((len(buckets), 2), bool)
        if responses.num_rows:
            response_buckets = responses["bucket"].to_numpy()
            bucket_starts = np.searchsorted(buckets, response_buckets)
            sizes = np.searchsorted(buckets, response_buckets, "right") - bucket_starts
            data, offsets = to_byte_buffer(responses["packed"].combine_chunks())
            flags = np.unpackbits(data).reshape(-1, 2)
            cross_block_flags[concat_ranges(bucket_starts, sizes)] = flags[
                concat_ranges(4 * offsets[:-1], sizes)
            ]
        repeated_spans = block.covered(
            groups.repeated | cross_block_flags[groups.group, 0], False, next_length
        )
        removed_spans = block.covered(
            groups.later | cross_block_flags[groups.group, 1], True, math.inf
        )
        return pa.concat_tables([repeated_spans, removed_spans])

    def repartition_and_group(id_col: str, df: DataFrame) -> GroupedData:
        """Group by ``id_col``, spreading groups round-robin since hashing so few keys causes skew."""
        return df.repartitionById(
            min(num_blocks, get_shuffle_partitions(df)), id_col
        ).groupBy(id_col)

    block_id = (
        pmod(xxhash64("id", "text_hash", "start"), lit(num_blocks))
        .cast("int")
        .alias("block")
    )
    by_block = repartition_and_group(
        "block", passages.select("id", "text_hash", "start", "passage", block_id)
    )
    responses = repartition_and_group(
        "bucket", by_block.applyInArrow(build_requests, MESSAGES_SCHEMA)
    ).applyInArrow(flag_duplicates, MESSAGES_SCHEMA)
    return by_block.cogroup(repartition_and_group("sender", responses)).applyInArrow(
        merge_responses, PASSAGES_SCHEMA
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each level's shuffle files once it is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    longest: float = math.inf,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find spans of repeated windows at each level whose ``length`` is at least ``window``.

    The search starts at half of ``window`` and doubles the length, up to ``longest``, until no
    candidates remain. Each row identifies a document by ``id`` and ``text_hash``, and a span by its
    zero-based ``start`` and its number of ``words``. Rows flagged as ``removed`` are spans of
    ``window``-word windows that have an earlier occurrence.
    """
    lengths = chain(
        [math.ceil(window / 2)] if window > 1 else [], (window << n for n in count())
    )
    full_text_columns = alias_columns(
        start=lit(0), passage=sanitized_text(), **document_key()
    )
    candidates = docs.filter("text != ''").select(*full_text_columns)
    repeats = None

    with _enable_shuffle_cleanup(docs.sparkSession), loop_scope(
        docs.sparkSession
    ) as start_iteration:
        for length, next_length in pairwise(lengths):
            candidate_bytes = (
                candidates.agg(F.sum(octet_length("passage"))).first()[0] or 0
            )
            if not candidate_bytes and repeats is not None:
                break
            start_iteration()
            record_dtype = (
                _PREFILTER_DTYPE
                if length < window
                else _DEDUP_DTYPE if length == window else _REPEAT_LENGTH_DTYPE
            )
            min_text_words = (
                next_length if next_length <= max(longest, window) else math.inf
            )
            # Cap the block count on very large corpora so one record per block still fits a bucket.
            num_blocks = (
                min(
                    candidate_bytes // block_bytes,
                    math.isqrt(candidate_bytes // BYTES_PER_WORD),
                )
                + 1
            )
            level_spans = _find_repeated_passages(
                candidates, length, min_text_words, record_dtype, num_blocks
            )
            level_spans = level_spans.withColumn("length", lit(length))
            level_spans = level_spans.filter(
                (col("length") >= window) | (col("passage") != "")
            )
            all_spans = materialize(
                level_spans
                if repeats is None
                else level_spans.unionByName(repeats, True)
            )
            candidates = all_spans.filter("passage != ''")
            repeats = all_spans.filter(col("length") >= window).drop("passage")
    return repeats


def _remove_spans_from_chunk(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words covered by ``spans`` from ``texts``, including their trailing whitespace."""
    data, text_offsets = to_byte_buffer(texts)
    words = split_words(texts)
    span_starts, span_sizes = (
        column.to_numpy() for column in spans.flatten().flatten()
    )
    text_starts = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    is_removed = np.zeros(words.bounds[-1], bool)
    is_removed[concat_ranges(text_starts + span_starts, span_sizes)] = True

    next_word_starts = np.append(words.byte_starts, len(data))[1:]
    byte_starts = words.byte_starts[is_removed]
    byte_ends = np.minimum(next_word_starts, text_offsets[words.owners + 1])[is_removed]
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = False
    remaining_texts = from_byte_buffer(
        data[keep_mask], sizes_to_offsets(segment_sums(keep_mask, text_offsets))
    ).cast(pa.string())
    columns = [remaining_texts, words.counts, segment_sums(is_removed, words.bounds)]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _remove_spans(text: Column, spans: Column) -> Column:
    def remove_from_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, batch_spans in batches:
            byte_starts = to_byte_buffer(texts)[1][:-1]
            chunks = (
                iter_chunks(column, byte_starts, CHUNK_BYTES)
                for column in (texts, batch_spans)
            )
            yield from map(_remove_spans_from_chunk, *chunks)

    return arrow_udf(remove_from_batches, "text string, n_words long, n_removed long")(
        text, spans
    )


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    longest: float = math.inf,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that has an earlier occurrence.

    Occurrences are ordered by document id, then by word position. Duplicates are detected on the
    original text, and retained words keep their whitespace. Adds ``n_words`` (before removal),
    ``n_removed`` and ``longest_repeat``: the largest length ``window * 2**k``, up to ``longest``,
    at which the text contains a repeated window, or 0 if there is none. ``longest`` does not
    affect the output text.

    All rows are returned, even if every word is removed. Null texts stay null and count as zero
    words; texts shorter than a window are unchanged. Null ids sort last. Windows with the same id
    and start position tie, so duplicate rows produce identical output. Empty input produces empty
    output.
    """
    repeats_col = unique_column_name(docs, "_repeats")
    spans = collect_set(when(col("removed"), struct("start", "words")))
    summary = struct(*alias_columns(spans=spans, longest=F.max("length"))).alias(
        repeats_col
    )
    repeats_by_doc = (
        find_repeats(docs, window, longest, block_bytes)
        .groupBy(*document_key())
        .agg(summary)
    )
    joined = join_annotations(docs, materialize(repeats_by_doc), document_key(), "left")

    had_text_col = unique_column_name(docs, "_had_text")
    joined = joined.withColumn(had_text_col, isnotnull("text"))
    deduplicated = with_struct_fields(
        joined, _remove_spans(sanitized_text(), col(repeats_col)["spans"])
    )
    output_columns = {
        "text": when(col(had_text_col), col("text")),
        "longest_repeat": zeroifnull(col(repeats_col)["longest"]),
    }
    return deduplicated.withColumns(output_columns).drop(repeats_col, had_text_col)
