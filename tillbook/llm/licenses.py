"""Detect license notices anywhere in a text using MinHash LSH over sliding windows.

Templates are split into short fragments, and texts into windows that overlap by one fragment
length, so any fragment that occurs in a text is fully contained in some window. This gives a lower
bound on their Jaccard similarity, which determines the number of bands needed for the target
recall. A band collision only makes a template a candidate. It becomes a match if enough of the
template's shingles occur close together in the text. The scan is a single pass with no shuffle, and
its cost is nearly independent of the number of templates.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort, struct

from tillbook.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    map_text_chunks,
    concat_ranges,
    split_tokens,
    segment_sums,
    window_hashes,
)
from tillbook.llm.documents import sanitized_text, with_struct_fields
from tillbook.llm.license_templates import TEMPLATES

SHINGLE_TOKENS = 2
# Measured in shingles. A window spans two strides; a template fragment spans at most one.
STRIDE = 4
# Maximum match length relative to the template, which leaves room for inserted names.
WINDOW_LENGTH_FACTOR = 1.25
# Templates with fewer shingles must match in full, since one word can distinguish two licenses.
SHORT_TEMPLATE_THRESHOLD = 16
MAX_TEMPLATE_BYTES = 1 << 20
CHUNK_BYTES = 1 << 19
FILTER_BITS = 22
MATCHES_SCHEMA = (
    "array<struct<license: string, start: int, tokens: int, containment: double>>"
)
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int32(),
        "tokens": pa.int32(),
        "containment": pa.float64(),
    }
)


def min_bands_for_recall(similarity: float, rows: int, recall: float) -> int:
    """Return the fewest bands of ``rows`` hashes that reach ``recall`` at this Jaccard similarity."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _hash_shingles(tokens: TokenizedTexts) -> np.ndarray:
    """Hash the shingle starting at each token, including shingles that cross a text boundary."""
    return window_hashes(tokens.hashes()[0], SHINGLE_TOKENS)


def _shingle_counts(tokens: TokenizedTexts) -> np.ndarray:
    return np.maximum(tokens.counts - SHINGLE_TOKENS + 1, 0)


class TemplateIndex:
    """An LSH index of template fragments, plus each template's shingles for verification."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        threshold: float,
        rows: int,
        recall: float,
    ):
        self.licenses, texts = zip(*templates)
        if sum(len(text.encode()) for text in texts) > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"every task holds the templates: {MAX_TEMPLATE_BYTES} bytes at most"
            )
        tokens = split_tokens(pa.array(texts))
        if tokens.counts.min() <= SHINGLE_TOKENS:
            raise ValueError(f"a template needs more than {SHINGLE_TOKENS} words")
        hashes = _hash_shingles(tokens)
        self.lengths = _shingle_counts(tokens)
        shingle_sequences = [
            hashes[start : start + n] for start, n in zip(tokens.bounds, self.lengths)
        ]
        self.shingles = [np.unique(sequence) for sequence in shingle_sequences]
        self.all_shingles = np.concatenate(self.shingles)
        self.bounds = sizes_to_offsets(
            np.array([len(shingles) for shingles in self.shingles])
        )
        thresholds = np.where(self.lengths < SHORT_TEMPLATE_THRESHOLD, 1.0, threshold)
        self.needed = np.ceil(np.diff(self.bounds) * thresholds - 1e-9)

        fragments = [
            (template_id, fragment)
            for template_id, sequence in enumerate(shingle_sequences)
            for fragment in np.array_split(sequence, math.ceil(len(sequence) / STRIDE))
        ]
        # If a template meets its containment threshold, at least one of its fragments does too.
        overlaps = [
            (len(set(f)), math.ceil(len(set(f)) * thresholds[t])) for t, f in fragments
        ]
        min_similarity = min(
            num_shared / (2 * STRIDE + size - num_shared)
            for size, num_shared in overlaps
        )
        shape = (min_bands_for_recall(min_similarity, rows, recall), rows)
        self.factors = (
            np.random.default_rng(0).integers(1 << 32, size=shape, dtype=np.uint32) | 1
        )

        padded = np.column_stack(
            [np.resize(fragment, STRIDE) for _, fragment in fragments]
        )
        keys = np.concatenate(
            list(self._band_keys(padded.astype(np.uint32), overlap=False))
        )
        template_ids = np.tile(
            [template_id for template_id, _ in fragments], len(self.factors)
        )
        self.keys, self.owners = np.unique(np.stack([keys, template_ids]), axis=1)

    @cached_property
    def in_use(self) -> np.ndarray:
        """Bitmap of indexed band key prefixes, used to reject most windows without a search."""
        return (
            np.bincount(self.keys >> (32 - FILTER_BITS), minlength=1 << FILTER_BITS) > 0
        )

    def _band_keys(self, strides: np.ndarray, overlap: bool) -> Iterator[np.ndarray]:
        """Yield each band's keys: one per shingle column, or per adjacent pair if ``overlap``."""
        for factors in self.factors:
            key = np.uint32(0)
            for factor in factors:
                minhashes = (strides * factor).min(axis=0)
                key = (
                    key
                    ^ (
                        np.minimum(minhashes[:-1], minhashes[1:])
                        if overlap
                        else minhashes
                    )
                ) * factor
            yield key

    def propose(
        self, shingles: np.ndarray, tokens: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the text index and candidate template ids for each text with a band collision."""
        # Align each text to a stride boundary and pad it with its last shingle for one extra
        # stride, so that its windows are independent of adjacent texts.
        shingle_counts = _shingle_counts(tokens)
        stride_counts = np.where(
            shingle_counts > 0, (shingle_counts - 1) // STRIDE + 2, 0
        )
        last_indices = np.repeat(
            tokens.bounds[:-1] + shingle_counts - 1, stride_counts * STRIDE
        )
        aligned = shingles[
            np.minimum(
                concat_ranges(tokens.bounds[:-1], stride_counts * STRIDE), last_indices
            )
        ]
        strides = aligned.astype(np.uint32).reshape(-1, STRIDE).T.copy()
        stride_to_text = np.repeat(np.arange(len(stride_counts)), stride_counts)

        hits = []
        for keys in self._band_keys(strides, overlap=True):
            windows = np.flatnonzero(
                self.in_use.take(keys >> np.uint32(32 - FILTER_BITS))
            )
            windows = windows[stride_to_text[windows] == stride_to_text[windows + 1]]
            hits.append(stride_to_text[windows] << 32 | keys[windows])
        text_ids, keys = np.divmod(np.unique(np.concatenate(hits)), 1 << 32)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        for text_id in np.unique(text_ids[bucket_sizes > 0]).tolist():
            text_slice = slice(*np.searchsorted(text_ids, [text_id, text_id + 1]))
            yield text_id, np.unique(
                self.owners[
                    concat_ranges(bucket_starts[text_slice], bucket_sizes[text_slice])
                ]
            )

    def verify(
        self, template_id: int, shingles: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the start, end and shared shingle count of each span that matches the template."""
        template_shingles = self.shingles[template_id]
        min_shared = self.needed[template_id]
        shingle_ids = np.minimum(
            np.searchsorted(template_shingles, shingles), len(template_shingles) - 1
        )
        positions = np.flatnonzero(template_shingles[shingle_ids] == shingles)
        ends = np.searchsorted(
            positions, positions + int(self.lengths[template_id] * WINDOW_LENGTH_FACTOR)
        )
        for first in np.flatnonzero(
            ends - np.arange(len(positions)) >= min_shared
        ).tolist():
            _, unique_indices = np.unique(
                shingle_ids[positions[first : ends[first]]], return_index=True
            )
            if len(unique_indices) >= min_shared:
                yield int(positions[first]), int(
                    positions[first + unique_indices.max()]
                ) + 1, len(unique_indices)

    def matches(self, shingles: np.ndarray, template_ids: Sequence[int]) -> list[tuple]:
        """Return a text's verified matches, keeping the best-scoring one where they overlap."""
        shared_counts = segment_sums(np.isin(self.all_shingles, shingles), self.bounds)
        verified = [
            (
                len(self.shingles[template_id]) - 2 * num_shared,
                end - start,
                start,
                template_id,
                num_shared,
            )
            for template_id in template_ids
            if shared_counts[template_id] >= self.needed[template_id]
            for start, end, num_shared in self.verify(template_id, shingles)
        ]
        covered = np.zeros(len(shingles), bool)
        selected = []
        for _, size, start, template_id, num_shared in sorted(verified):
            if not covered[start : start + size].any():
                covered[start : start + size] = True
                num_tokens = size + SHINGLE_TOKENS - 1
                containment = num_shared / len(self.shingles[template_id])
                selected.append(
                    (self.licenses[template_id], start, num_tokens, containment)
                )
        return sorted(selected, key=lambda match: match[1])

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text."""
        tokens = split_tokens(texts)
        shingles = _hash_shingles(tokens)
        shingle_counts = _shingle_counts(tokens)
        results = [[] for _ in range(len(texts))]
        for text_id, template_ids in self.propose(shingles, tokens):
            results[text_id] = self.matches(
                shingles[tokens.bounds[text_id] :][: shingle_counts[text_id]],
                template_ids,
            )
        return pa.array(results, pa.list_(_MATCH_TYPE))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    rows_per_band: int = 2,
    recall: float = 0.9999,
) -> DataFrame:
    """Add ``matches`` (all notices in the full text) and ``licenses`` (their distinct names).

    ``templates`` are (license, notice text) pairs. Each match has a ``license``, a zero-based
    ``start``, a length in ``tokens`` (alphanumeric runs) and a ``containment``: the fraction of the
    template's shingles found, which is at least ``threshold``. Matching ignores case, punctuation
    and line breaks. A notice that has that fraction of one template fragment within a single window
    becomes a candidate with probability at least ``recall``.

    Null and empty texts have no matches. Ties between overlapping matches are broken by shortest
    length, then earliest start, then template order. Only ``text`` is read, so duplicate rows get
    identical results. Empty input produces empty output.
    """
    index = TemplateIndex(templates, threshold, rows_per_band, recall)
    matches = map_text_chunks(
        sanitized_text(), partial(map, index.scan), MATCHES_SCHEMA, CHUNK_BYTES
    )
    scanned_df = with_struct_fields(docs, struct(matches.alias("matches")))
    return scanned_df.withColumn(
        "licenses", array_sort(array_distinct("matches.license"))
    )
