"""Byte-level BPE tokenization: a trie-based encoder and a decoder.

Removing the last token from a word's encoding gives the encoding of the remaining prefix. Each
prefix therefore only needs to store its last token, which is derived from those of shorter
prefixes. Each task inserts its distinct uncached words into a trie and computes these states depth
first, so shared prefixes are encoded once and even very long words take linear time. Texts are
then assembled from their word encodings. No shuffle is required.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.arrays import (
    WHITE_SPACE,
    BatchMemoizer,
    sizes_to_offsets,
    from_byte_buffer,
    lookup_byte_flags,
    map_text_chunks,
    concat_ranges,
    to_byte_buffer,
    iter_chunks,
)
from tillbook.llm.documents import sanitized_text, with_struct_fields

CHUNK_BYTES = 2 << 20
TOKEN_BATCH_SIZE = 1 << 18
MAX_CACHED_STEPS = 300_000
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# The pre-tokenizer always splits these marks from preceding Latin, Greek or Cyrillic letters.
_PUNCTUATION = ".,;:!?"
_SIMPLE_SNIPPET_PATTERN = f"^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+[{_PUNCTUATION}]*$"
_NONE = -1


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes other than space map to themselves."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def read_vocabulary(path: str) -> dict:
    """Read ``ids``, ``merges`` and ``special`` tokens from a ``tokenizers`` byte-level BPE file.

    Raises ``ValueError`` for unsupported configurations to avoid producing incorrect encodings.
    """
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or not _unicode_to_bytes().keys() <= model["vocab"].keys()
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        or any(token["content"].split() != [token["content"]] for token in added_tokens)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    ids = model["vocab"]
    seen_tokens = set(_unicode_to_bytes())
    merges = []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if (
            left not in seen_tokens
            or right not in seen_tokens
            or left + right in seen_tokens
        ):
            raise ValueError(
                f"the merges in {path} do not make each token once, from earlier ones"
            )
        seen_tokens.add(left + right)
        merges.append((ids[left], ids[right], ids[left + right]))
    return {
        "ids": ids,
        "merges": merges,
        "special": {t["content"]: t["id"] for t in added_tokens},
    }


@dataclass(frozen=True)
class Trie:
    """Trie nodes in depth-first order, stored as depth, byte label and end-of-word arrays."""

    depths: np.ndarray
    labels: np.ndarray
    ends_word: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Trie":
        """Build a trie from sorted, distinct words, sharing the prefixes of adjacent words."""
        data, offsets = to_byte_buffer(words)
        positions = np.arange(len(data))
        sizes = np.diff(offsets)
        word_starts = np.repeat(offsets[:-1], sizes)
        depths = positions - word_starts + 1
        prev_sizes = np.repeat(np.append(0, sizes)[:-1], sizes)
        is_mismatch = (depths > prev_sizes) | (data != data[positions - prev_sizes])
        is_new = np.maximum.accumulate(positions * is_mismatch) >= word_starts
        return cls(
            depths[is_new], data[is_new], (depths == np.repeat(sizes, sizes))[is_new]
        )


class TrieEncoder:
    """Encodes words as packed 32-bit token IDs."""

    def __init__(self, vocabulary: dict):
        ids = vocabulary["ids"]
        char_to_byte = _unicode_to_bytes()
        self.byte_tokens = np.array(
            [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )
        self.lengths = [0] * (max(ids.values()) + 1)
        for text, token in ids.items():
            self.lengths[token] = len(text)
        merges = list(enumerate(vocabulary["merges"]))
        self.merges = {
            (left, right): (rank, token) for rank, (left, right, token) in merges
        }
        self.right_halves = {token: (rank, right) for rank, (_, right, token) in merges}
        self.steps: dict[int, int] = {}
        self.visited_nodes = 0

    def _merged(self, prev_token: int, token: int) -> int:
        """Return the merge of ``token`` with a suffix of ``prev_token``, or ``_NONE``.

        The candidates are ``prev_token`` and its successive right children in the merge tree. The
        lowest-ranked merge that applies before its candidate is merged into its parent is used.
        """
        merged, rank_limit = _NONE, len(self.merges)
        while prev_token != _NONE:
            rank, result = self.merges.get((prev_token, token), (rank_limit, _NONE))
            if rank < rank_limit:
                merged = result
            rank_limit, prev_token = self.right_halves.get(prev_token, (0, _NONE))
        return merged

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs for each word. Words must be non-empty."""
        if len(self.steps) > MAX_CACHED_STEPS:
            self.steps.clear()
        unique_words = words.unique().sort()
        reversed_tokens, offsets = map(np.array, self._walk(Trie.of(unique_words)))
        tokens = reversed_tokens[::-1].astype("<i4")
        encodings_desc = from_byte_buffer(
            tokens.view(np.uint8), 4 * (len(tokens) - offsets[::-1])
        )
        return encodings_desc.take(
            len(unique_words) - 1 - pc.index_in(words, unique_words).to_numpy()
        )

    def _walk(self, trie: Trie) -> tuple[list[int], list[int]]:
        """Traverse the trie and return the tokens, reversed within each word, and word offsets."""
        lengths = self.lengths
        merge_cache = self.steps
        vocab_size = len(self.lengths)
        self.visited_nodes += len(trie.depths)
        # Last token of each prefix on the current path, indexed by prefix length.
        last_tokens = [_NONE] * (trie.depths.max(initial=0) + 1)
        nodes = (trie.depths, self.byte_tokens[trie.labels], trie.ends_word)
        reversed_tokens, offsets = [], [0]
        for depth, merged, ends_word in zip(*(column.tolist() for column in nodes)):
            while merged != _NONE:
                token = merged
                prev_token = last_tokens[depth - lengths[token]]
                if (
                    merged := merge_cache.get(key := prev_token * vocab_size + token)
                ) is None:
                    merged = merge_cache[key] = self._merged(prev_token, token)
            last_tokens[depth] = token
            if ends_word:
                while depth:
                    reversed_tokens.append(last_tokens[depth])
                    depth -= lengths[last_tokens[depth]]
                offsets.append(len(reversed_tokens))
        return reversed_tokens, offsets


class TextEncoder:
    """Encodes texts by splitting them into snippets and caching each snippet's encoding.

    A snippet spans from the whitespace before one word to the whitespace before the next.
    Pre-tokens never cross these boundaries, so each distinct snippet is pre-tokenized separately.
    """

    def __init__(self, vocabulary: dict):
        self.words = TrieEncoder(vocabulary)
        self.split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.special = vocabulary["special"]
        packed = [token.to_bytes(4, "little") for token in self.special.values()]
        self.special_ids = pa.array(packed, pa.large_binary())
        self.special_texts = pa.array(list(self.special), pa.large_binary())
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.opens_word = ~WHITE_SPACE
        self.opens_word[
            [*_MULTIBYTE_SPACE_LEAD_BYTES, *(text.encode()[0] for text in self.special)]
        ] = False
        self.snippets = BatchMemoizer(pa.large_binary())

    def _word_sizes(self, snippet: str) -> Iterator[int]:
        """Yield the byte length of each word and special token in a snippet."""
        for i, part in enumerate(self.special_pattern.split(snippet)):
            if i % 2:
                yield len(part.encode())
            else:
                yield from (len(word) for word, _ in self.split(part))

    def _word_bounds(self, snippets: pa.Array) -> np.ndarray:
        """Return the byte offsets of word boundaries. Simple snippets skip the pre-tokenizer."""
        data, offsets = to_byte_buffer(snippets)
        is_simple = pc.match_substring_regex(
            snippets, _SIMPLE_SNIPPET_PATTERN
        ).to_numpy(False)
        for text in self.special:
            is_simple &= ~pc.match_substring(snippets, text).to_numpy(False)
        trimmed_sizes = pc.binary_length(
            pc.ascii_rtrim(snippets, _PUNCTUATION)
        ).to_numpy()
        complex_snippets = snippets.filter(~is_simple).to_pylist()
        sizes = [
            size for snippet in complex_snippets for size in self._word_sizes(snippet)
        ]
        complex_positions = concat_ranges(
            offsets[:-1][~is_simple], np.diff(offsets)[~is_simple]
        )

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[(offsets[:-1] + trimmed_sizes)[is_simple]] = True
        is_boundary[complex_positions[sizes_to_offsets(sizes)[:-1]]] = True
        return np.flatnonzero(is_boundary)

    def _encode_snippets(self, strings: list[str]) -> pa.Array:
        snippets = pa.array(strings, pa.large_string())
        (data, snippet_offsets), word_offsets = to_byte_buffer(
            snippets
        ), self._word_bounds(snippets)
        words = from_byte_buffer(data, word_offsets)
        special_ids = self.special_ids.take(pc.index_in(words, self.special_texts))
        packed, packed_offsets = to_byte_buffer(
            pc.coalesce(special_ids, self.words.encode(words))
        )
        return from_byte_buffer(
            packed, packed_offsets[np.searchsorted(word_offsets, snippet_offsets)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token IDs for each text."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = lookup_byte_flags(
            WHITE_SPACE, data[:-1]
        ) & lookup_byte_flags(self.opens_word, data[1:])
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        snippet_offsets = np.flatnonzero(is_boundary)
        snippets = from_byte_buffer(data, snippet_offsets)
        packed, packed_offsets = to_byte_buffer(
            self.snippets.map(self._encode_snippets, snippets)
        )
        token_offsets = (
            packed_offsets[np.searchsorted(snippet_offsets, text_offsets)] // 4
        )
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), packed.view(np.int32)
        )


class TextDecoder:
    """Decodes lists of token IDs to text."""

    def __init__(self, vocabulary: dict):
        char_to_byte = _unicode_to_bytes()
        ids = vocabulary["ids"]
        id_to_bytes = {
            token: bytes(map(char_to_byte.get, text)) for text, token in ids.items()
        }
        id_to_bytes |= {
            token: text.encode() for text, token in vocabulary["special"].items()
        }
        self.unknown = max(id_to_bytes) + 1
        self.table = pa.array(
            [id_to_bytes.get(n, b"") for n in range(self.unknown + 1)], pa.binary()
        )

    def _decode_some(self, id_lists: pa.Array) -> pa.Array:
        tokens = id_lists.flatten().fill_null(self.unknown).to_numpy()
        tokens = np.where((tokens < 0) | (tokens > self.unknown), self.unknown, tokens)
        data, offsets = to_byte_buffer(self.table.take(tokens))
        texts = from_byte_buffer(
            data,
            offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to a string."""
        chunks = iter_chunks(
            id_lists, id_lists.offsets.to_numpy()[:-1], TOKEN_BATCH_SIZE
        )
        return pa.concat_arrays(
            [pa.array([], pa.string()), *map(self._decode_some, chunks)]
        )


def encode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, matching the ``tokenizers`` library.

    Special tokens in the text are recognized, but none are inserted, and there is no truncation or
    padding. Null or empty text yields an empty array. The result depends only on ``text``, so
    duplicate texts and rows get identical IDs. Empty input returns an empty DataFrame.
    """
    vocabulary = read_vocabulary(tokenizer_path)

    def encode_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(TextEncoder(vocabulary).encode, chunks)

    ids = map_text_chunks(sanitized_text(), encode_chunks, "array<int>", CHUNK_BYTES)
    return with_struct_fields(docs_df, struct(ids.alias("token_ids")))


def decode_token_ids(ids: Column, tokenizer_path: str) -> Column:
    """Decode a column of token ID arrays to text, including special tokens.

    Null and unknown IDs are skipped, a null array decodes to an empty string, and invalid UTF-8
    is replaced with U+FFFD.
    """
    decoder = TextDecoder(read_vocabulary(tokenizer_path))

    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    return arrow_udf(decode, "string")(ids)


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Fuse :func:`encode` and :func:`decode_token_ids` in one Python worker to halve memory use.

    Adds ``packed_ids``, the token IDs as little-endian 32-bit integers (the training file format),
    and ``decoded_text``, the text decoded from those IDs.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    decoder = TextDecoder(vocabulary)

    def encode_and_decode(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(TextEncoder(vocabulary).encode, chunks):
            data = ids.values.to_numpy().astype("<i4", copy=False).view(np.uint8)
            packed = from_byte_buffer(data, 4 * ids.offsets.to_numpy()).cast(
                pa.binary()
            )
            columns = [packed, decoder.decode(ids)]
            yield pa.StructArray.from_arrays(columns, ["packed_ids", "decoded_text"])

    result_schema = "packed_ids binary, decoded_text string"
    return with_struct_fields(
        docs_df,
        map_text_chunks(
            sanitized_text(), encode_and_decode, result_schema, CHUNK_BYTES
        ),
    )
