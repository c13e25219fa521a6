"""A fastText-style quality classifier based on learned subword embeddings.

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document is
represented by the mean of its embeddings, which a softmax layer maps to class probabilities. Both
are trained with stochastic gradient descent, following Joulin et al., "Bag of Tricks for Efficient
Text Classification" (2017). Scoring is a single pass over the corpus with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, xxhash64

from tillbook.functions.columns import alias_columns
from tillbook.llm.arrays import (
    sizes_to_offsets,
    map_text_chunks,
    to_byte_buffer,
    mix64,
    iter_chunks,
    split_words,
    segment_sums,
)
from tillbook.llm.documents import (
    get_labelled_texts,
    resolve_labels,
    sanitized_text,
    with_struct_fields,
)
from tillbook.sources.scratch import materialize, scratch_scope

# Small enough for a chunk's n-gram arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 17
SHORTEST_GRAM, LONGEST_GRAM = 3, 5
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def hashed_features(
    texts: pa.Array, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature ids (embedding row indices) and per-text offsets for each feature type."""
    words = split_words(texts)
    (hashes,) = words.hashes()
    yield hashes >> np.uint64(64 - bits), words.bounds

    # Hash each bigram by the difference of its word hashes, so that all immediately repeated words
    # share one feature, however rare the word.
    bigram_starts = words.window_starts(2)
    bigram_hashes = mix64(hashes[bigram_starts + 1] - hashes[bigram_starts])
    yield bigram_hashes >> np.uint64(64 - bits), np.searchsorted(
        bigram_starts, words.bounds
    )

    # Character n-grams stay within a word and the two spaces that mark its boundaries.
    padded = "".join(f" {text} " for text in texts.to_pylist())
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).copy()
    code_points[(code_points >= 0x09) & (code_points <= 0x0D)] = 0x20
    text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 2)
    ngram_hashes = code_points * _NGRAM_HASH_MULTIPLIER
    within_word = np.ones(len(code_points), bool)
    for length in range(2, LONGEST_GRAM + 1):
        last_chars = code_points[length - 1 :]
        ngram_hashes = (ngram_hashes[:-1] ^ last_chars) * _NGRAM_HASH_MULTIPLIER
        within_word = within_word[:-1]
        if length >= SHORTEST_GRAM:
            feature_ids = ngram_hashes[within_word] >> np.uint32(32 - bits)
            yield feature_ids, sizes_to_offsets(
                segment_sums(within_word, np.minimum(text_offsets, len(ngram_hashes)))
            )
        within_word = within_word & (last_chars != 0x20)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """The embedding table, and the weights and biases of the softmax layer."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of label 1 for the full text.

        Only ``text`` is read, so identical texts and duplicate rows get the same score. Null or
        blank text has no features and is scored from the biases alone. Empty input produces empty
        output.
        """
        # Averaging commutes with the linear layer, so tasks only need two logits per feature.
        feature_logits = (self.embeddings @ self.weights).T.copy()
        biases = self.biases
        bits = len(self.embeddings).bit_length() - 1

        def predict_proba(texts: pa.Array) -> pa.Array:
            logits = np.zeros((2, len(texts)))
            feature_counts = np.zeros(len(texts))
            for feature_ids, offsets in hashed_features(texts, bits):
                feature_ids = feature_ids.astype(np.intp)
                logits += [
                    segment_sums(class_logits.take(feature_ids), offsets)
                    for class_logits in feature_logits
                ]
                feature_counts += np.diff(offsets)
            return pa.array(
                _softmax(logits / np.maximum(feature_counts, 1) + biases[:, None])[1]
            )

        score = map_text_chunks(
            sanitized_text(),
            lambda chunks: map(predict_proba, chunks),
            "double",
            CHUNK_BYTES,
        )
        return with_struct_fields(docs, struct(score.alias("score")))


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample whole labelled texts in hash order, up to ``max_documents`` and ``max_bytes``."""
    sample_hash = xxhash64("doc_id", lit(seed))
    sampled_labels_df = (
        resolve_labels(labels).orderBy(sample_hash, "doc_id").limit(max_documents)
    )
    metadata_columns = alias_columns(
        draw=sample_hash, text_hash=xxhash64("text"), bytes=octet_length("text")
    )
    texts_df = get_labelled_texts(docs, sampled_labels_df).select(
        "text", "label", *metadata_columns
    )
    texts_df = materialize(texts_df.filter(col("bytes") <= max_bytes // 16).distinct())

    key_columns = ["draw", "text_hash"]
    cumulative_bytes = F.sum("bytes").over(Window.orderBy(*key_columns))
    sizes_df = (
        texts_df.select(*key_columns, "bytes")
        .orderBy(*key_columns)
        .limit(max_documents)
    )
    within_budget_df = sizes_df.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= max_bytes
    )
    sample = texts_df.join(broadcast(within_budget_df), key_columns, "semi").toArrow()
    return sample.sort_by([(name, "ascending") for name in key_columns])


def _iter_feature_bags(
    texts: pa.Array, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature ids and their relative frequencies."""
    for chunk in iter_chunks(texts, to_byte_buffer(texts)[1][:-1], CHUNK_BYTES):
        features_by_type = [
            [
                feature_ids[start:end].astype(np.int32)
                for start, end in pairwise(offsets)
            ]
            for feature_ids, offsets in hashed_features(chunk, bits)
        ]
        for text_features in zip(*features_by_type):
            feature_ids, counts = np.unique(
                np.concatenate(text_features), return_counts=True
            )
            yield feature_ids, (counts / max(counts.sum(), 1)).astype(np.float32)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 16 << 20,
    table_bits: int = 19,
    embedding_dim: int = 8,
    steps: int = 20_000,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents with a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Training uses a random sample of at most ``max_documents`` whole texts and ``max_bytes`` in
    total, skipping any text larger than ``max_bytes // 16``. It runs ``steps`` single-document SGD
    updates with a learning rate that decays linearly to zero. The result is independent of input
    partitioning. Null ids and labels are ignored, null texts are treated as empty, and rows are
    deduplicated. With no training examples, the model scores every document 0.5.
    """
    with scratch_scope(docs.sparkSession):
        sample = sample_training_data(docs, labels, max_documents, max_bytes, seed)
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << table_bits, embedding_dim), np.float32)
    weights = rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(np.float32)
    biases = np.zeros(2, np.float32)
    if not sample.num_rows:
        return QualityModel(embeddings, weights, biases)

    bags = list(_iter_feature_bags(sample["text"].combine_chunks(), table_bits))
    targets = sample["label"].to_numpy()
    # Scale up embedding updates: their effect on the mean embedding is proportional to the sum of
    # squared frequencies, which is far below 1.
    embedding_lr_scale = 1 / max(
        float(np.mean([frequencies @ frequencies for _, frequencies in bags])), 1e-4
    )
    epoch_orders = [rng.permutation(len(bags)) for _ in range(0, steps, len(bags))]
    for step, example_index in enumerate(np.concatenate(epoch_orders)[:steps]):
        feature_ids, frequencies = bags[example_index]
        vectors = embeddings.take(feature_ids, axis=0)
        mean_embedding = frequencies @ vectors
        gradient = _softmax(mean_embedding @ weights + biases)
        gradient[targets[example_index]] -= 1
        gradient *= learning_rate * (1 - step / steps)
        embeddings[feature_ids] = vectors - np.outer(
            frequencies, embedding_lr_scale * (weights @ gradient)
        )
        weights -= np.outer(mean_embedding, gradient)
        biases -= gradient
    return QualityModel(embeddings, weights, biases)
