"""Token counting with a content-addressed cache.

Counts are keyed by a digest of the tokenizer and a digest of the normalized text. Each run looks up
its texts, tokenizes one document per missing digest, and appends the new counts to the cache.
Duplicate texts within a corpus and texts cached by earlier runs are therefore never re-tokenized.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, sha2, struct, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillbook.functions.columns import alias_columns
from tillbook.llm.arrays import (
    BatchMemoizer,
    map_text_chunks,
    split_words,
    segment_sums,
)
from tillbook.llm.documents import (
    document_key,
    join_annotations,
    normalize_whitespace,
    sanitized_text,
)
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_if_present

CACHE_SCHEMA = "digest binary, n_tokens bigint"
CHUNK_BYTES = 4 << 20

# Normalizers that process each word independently, and pre-tokenizers that drop all whitespace.
_WORDWISE_NORMALIZERS = [
    *(
        {"type": kind}
        for kind in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_SPACE_DROPPING_PRE_TOKENIZERS = [
    *({"type": kind} for kind in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def _is_whitespace_invariant(config: dict) -> bool:
    """Return whether words are guaranteed to tokenize independently, regardless of whitespace."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_pre_tokenizer, *other_pre_tokenizers = pre_tokenizer.get("pretokenizers") or [
        pre_tokenizer
    ]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and first_pre_tokenizer in _SPACE_DROPPING_PRE_TOKENIZERS
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation")
            for step in other_pre_tokenizers
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


@dataclass(frozen=True)
class TokenizerFile:
    """In-memory copy of a tokenizer file, so executors do not need access to the file itself."""

    library: str
    content: bytes
    ignores_spacing: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Load a SentencePiece ``.model`` file or a Hugging Face tokenizers ``.json`` file."""
        content = Path(path).read_bytes()
        if Path(path).suffix == ".model":
            return cls("sentencepiece", content, False)
        return cls("tokenizers", content, _is_whitespace_invariant(json.loads(content)))

    @property
    def digest(self) -> str:
        """Cache key derived from the file content and the tokenizer library's name and version."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def counter(self) -> Callable[[pa.Array], list[int] | np.ndarray]:
        """Return a per-text token counter that adds no special tokens and never pads or truncates."""
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [
                len(processor.encode(text)) for text in texts.to_pylist()
            ]
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.ignores_spacing:
            return _make_per_word_counter(tokenizer)
        return lambda texts: [
            len(tokenizer.encode(text, add_special_tokens=False))
            for text in texts.to_pylist()
        ]


def _make_per_word_counter(tokenizer: Tokenizer) -> Callable[[pa.Array], np.ndarray]:
    """Build a counter that sums per-word token counts, memoizing them within each task."""
    memoizer = BatchMemoizer(pa.int64())

    def count_word_tokens(words: list[str]) -> np.ndarray:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(words))

    def count_text_tokens(texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        return segment_sums(
            memoizer.map(count_word_tokens, words.strings).to_numpy(), words.bounds
        )

    return count_text_tokens


def _encoded_length(tokenizer: TokenizerFile) -> Column:
    def count_chunk_tokens(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in chunks:
            counter = counter or tokenizer.counter()
            yield pa.array(counter(texts), pa.int64())

    return map_text_chunks(sanitized_text(), count_chunk_tokens, "bigint", CHUNK_BYTES)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cached`` for every row of ``docs``.

    ``cache_dir`` is an append-only Parquet table on shared storage, partitioned by tokenizer and
    created if missing. ``cached`` indicates whether the count was in the cache before this run.
    Normalization never changes a token count: whitespace is collapsed only if the tokenizer drops
    it. Each run writes to its own subdirectory, so concurrent runs cannot conflict, and duplicate
    cache entries are harmless.

    Null texts are treated as empty and have zero tokens. Long texts are not truncated. Rows with a
    null or duplicate id each get their own count. Other columns are ignored, and empty input
    produces empty output.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    partition_path = f"{cache_dir}/tokenizer={tokenizer.digest}"
    normalized_text = (
        normalize_whitespace(sanitized_text())
        if tokenizer.ignores_spacing
        else sanitized_text()
    )
    metadata_columns = alias_columns(
        n_bytes=octet_length(sanitized_text()).cast("long"),
        digest=unhex(sha2(normalized_text, 256)),
        document=struct(*alias_columns(**document_key())),
    )
    doc_digests = materialize(docs.select("doc_id", *metadata_columns))

    cache_entries = read_if_present(docs.sparkSession, partition_path, CACHE_SCHEMA)
    cached_counts = cache_entries.groupBy("digest").agg(
        F.min("n_tokens").alias("n_tokens")
    )
    distinct_digests = doc_digests.groupBy("digest").agg(
        F.min("document").alias("document")
    )
    lookup_results = materialize(distinct_digests.join(cached_counts, "digest", "left"))
    cache_hits = lookup_results.filter("n_tokens IS NOT NULL")
    counts = cache_hits.select("digest", "n_tokens", lit(True).alias("cached"))

    cache_misses = materialize(
        lookup_results.filter("n_tokens IS NULL").select("digest", "document.*")
    )
    if not cache_misses.isEmpty():
        uncached_docs = join_annotations(
            docs.select("doc_id", "text"), cache_misses, document_key(), "inner"
        )
        computed_counts = uncached_docs.select(
            "digest", _encoded_length(tokenizer).alias("n_tokens")
        )
        new_entries = materialize(computed_counts.distinct())
        new_entries.write.parquet(f"{partition_path}/run={uuid.uuid4()}")
        counts = counts.unionByName(new_entries.withColumn("cached", lit(False)))

    docs_with_counts = lookup_join(doc_digests, counts, ["digest"])
    return docs_with_counts.select("doc_id", "n_bytes", "n_tokens", "cached")
