"""Executor-side NumPy and Arrow helpers for chunking, tokenizing and hashing text."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 1 << 20
# Hashing makes many passes over the data, so use batches that fit in the CPU cache.
HASHED_AT_ONCE = 1 << 14
MEMO_BYTES, MEMO_BATCH = 32 << 20, 10_000
WHITE_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_NOT_ALPHANUMERIC = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_LOW_BYTES = np.uint64([256**count - 1 for count in range(9)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. The offsets must cover the entire array."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def lookup_byte_flags(kind: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute ``kind[data]`` for a boolean lookup table, without upcasting bytes to indices."""
    return np.frombuffer(data.tobytes().translate(kind.tobytes()), bool)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and their offsets into it."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunks(values: pa.Array, starts: np.ndarray, limit: int) -> Iterator[pa.Array]:
    """Split an array into chunks of whole values, each exceeding ``limit`` by at most one value."""
    chunk_starts = np.flatnonzero(np.diff(starts // limit, prepend=-1)).tolist()
    return (values[start:end] for start, end in pairwise([*chunk_starts, len(values)]))


def map_text_chunks(
    text: Column,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of whole texts in an Arrow UDF, producing one result per text.

    Memory usage scales with the chunk size or the longest text, whichever is larger.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            iter_chunks(batch, to_byte_buffer(batch)[1][:-1], chunk_bytes)
            for batch in batches
        )
        yield from func(chain.from_iterable(chunks))

    return arrow_udf(process_batches, result_type)(text)


class BatchMemoizer:
    """Per-task cache for an expensive function of short strings.

    Cache misses are passed to ``compute`` in sorted batches. Results are stored in Arrow arrays,
    which use far less memory than a dict. The cache is cleared once it exceeds ``MEMO_BYTES``.
    """

    def __init__(self, result_type: pa.DataType):
        self.known = pa.array([], pa.large_binary())
        self.results = pa.array([], result_type)

    def map(
        self, compute: Callable[[list[str]], Sequence], strings: pa.Array
    ) -> pa.Array:
        """Return the result for each string, computing only cache misses."""
        if self.known.nbytes + self.results.nbytes > MEMO_BYTES:
            self.known, self.results = self.known[:0], self.results[:0]
        encoded = pa.concat_arrays([self.known, strings]).dictionary_encode()
        misses = encoded.dictionary[len(self.known) :]
        indices = encoded.indices[len(self.known) :]
        order = pc.sort_indices(misses)
        batches = iter_chunks(
            misses.take(order).cast(pa.large_string()),
            np.arange(len(misses)),
            MEMO_BATCH,
        )
        key_lists = (batch.to_numpy(False).tolist() for batch in batches)
        computed = [pa.array(compute(keys), self.results.type) for keys in key_lists]
        new_results = pa.concat_arrays([self.results[:0], *computed]).take(
            pc.sort_indices(order)
        )
        self.known, self.results = encoded.dictionary, pa.concat_arrays(
            [self.results, new_results]
        )
        return self.results.take(indices)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window by combining smaller windows, at most doubling in size per pass."""
    stride = max(HASHED_AT_ONCE, 8 * window_size)
    chunks = [hashes[:0]]
    for start in range(0, len(hashes), stride):
        chunk = hashes[start : start + stride + window_size - 1]
        current_size = 1
        while current_size < window_size:
            step = min(current_size, window_size - current_size)
            chunk = mix64(chunk[:-step] * _GOLDEN + chunk[step:])
            current_size += step
        chunks.append(chunk)
    return np.concatenate(chunks)


def _hash_byte_ranges(
    uint64_view: np.ndarray, starts: np.ndarray, ends: np.ndarray, lanes: int
) -> list[np.ndarray]:
    """Hash byte ranges, given a view of the 8-byte block starting at each byte offset."""
    block_counts = (ends - starts + 7) >> 3
    offsets = sizes_to_offsets(block_counts)
    block_starts = np.repeat(starts - 8 * offsets[:-1], block_counts) + 8 * np.arange(
        offsets[-1]
    )
    remaining = np.repeat(ends, block_counts) - block_starts
    blocks = uint64_view[block_starts] & _LOW_BYTES.take(remaining, mode="clip")
    # Key each block by its distance from the end so the hash depends on block order and length.
    distances = np.arange(1, lanes * (remaining.max() + 1) + 1, dtype=np.uint64)
    keys = mix64(distances * _GOLDEN).reshape(-1, lanes).T
    prefix_sums = (
        np.cumsum(mix64(blocks ^ lane_keys.take(remaining))) for lane_keys in keys
    )
    return [
        np.diff(sums[offsets[1:] - 1], prepend=np.uint64(0)) for sums in prefix_sums
    ]


@dataclass(frozen=True)
class TokenizedTexts:
    """Word spans for a batch of texts. The words of text ``i`` start at index ``bounds[i]``.

    ``data`` holds the concatenated text bytes, and ``inside`` is true for bytes within a word.
    """

    data: np.ndarray
    inside: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    @property
    def strings(self) -> pa.Array:
        """The bytes of each word."""
        return from_byte_buffer(
            self.data[self.inside], sizes_to_offsets(self.byte_ends - self.byte_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of each window of ``window_size`` words within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def hashes(self, lanes: int = 1) -> list[np.ndarray]:
        """Compute ``lanes`` independent 64-bit hashes per word, each summed over 8-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        hashes = np.empty((lanes, len(self.byte_starts)), np.uint64)
        for batch_start in range(0, len(self.byte_starts), HASHED_AT_ONCE):
            batch = slice(batch_start, batch_start + HASHED_AT_ONCE)
            starts = self.byte_starts[batch]
            ends = self.byte_ends[batch]
            hashes[:, batch] = _hash_byte_ranges(uint64_view, starts, ends, lanes)
        return list(hashes)


def split_words(
    texts: pa.Array, separators: np.ndarray = WHITE_SPACE
) -> TokenizedTexts:
    """Split texts into words on separator bytes."""
    data, text_offsets = to_byte_buffer(texts)
    word_mask = lookup_byte_flags(~separators, data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & word_mask)
    ends = np.flatnonzero(is_boundary[1:] & word_mask) + 1
    return TokenizedTexts(
        data, word_mask, np.searchsorted(starts, text_offsets), starts, ends
    )


def split_tokens(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase Unicode alphanumeric tokens."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    return split_words(normalized, _NOT_ALPHANUMERIC)
