"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002).

Each text is hashed to 64 bits in one pass. Fingerprints are deduplicated before the search, so
exact duplicates add no search cost. Vantage-point trees then find all fingerprint pairs within the
Hamming distance threshold, and the connected components of those pairs form the groups.
"""

from collections.abc import Iterator
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct
from xxhash import xxh64_intdigest

from tillbook.functions.columns import alias_columns
from tillbook.llm.arrays import map_text_chunks
from tillbook.llm.documents import (
    document_key,
    join_annotations,
    unique_column_name,
    sanitized_text,
)
from tillbook.llm.vantage_trees import spanning_links
from tillbook.operators.components import find_connected_components
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Largest batch whose per-bit counts cannot overflow uint16.
SHINGLE_BATCH_SIZE = 65_535


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_weights = np.zeros(64, np.int64)
    for batch in batched(hashes, SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_weights += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            batch
        )
    return np.packbits(bit_weights > 0).tobytes()


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of ``text`` as a bigint.

    A bit is set if it is set in more than half of the shingle hashes. Text is lowercased (ASCII
    only) and split on ASCII whitespace. Every occurrence of a shingle is counted. A text shorter
    than ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks:
            texts = chunk.cast(pa.large_binary()).to_pylist()
            packed = b"".join(
                _compute_fingerprint(text, shingle_words) for text in texts
            )
            yield pa.array(np.frombuffer(packed, "<i8"))

    return map_text_chunks(text, fingerprint_chunks, "bigint")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's ``first`` document and cluster ``root``."""
    fingerprint = simhash_fingerprint(sanitized_text(), shingle_words)
    doc_fingerprints = materialize(
        docs.select("doc_id", *alias_columns(fingerprint=fingerprint, **document_key()))
    )
    first_doc = F.min(struct("id", "text_hash", "doc_id")).alias("first")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(first_doc)
    )
    roots = find_connected_components(
        spanning_links(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    clusters = distinct_fingerprints.join(roots, "fingerprint", "left")
    return doc_fingerprints, clusters.withColumn(
        "root", coalesce("root", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest id in the connected component.

    Null texts and texts with no words have fingerprint 0 and are clustered normally. Long texts
    are not truncated, and duplicate rows are preserved. Rows with a null id are clustered too;
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input produces empty output.
    """
    doc_fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    clusters = materialize(clusters)
    component_ids = materialize(
        clusters.groupBy("root").agg(F.min("first.doc_id").alias("component_id"))
    )
    component_lookup = lookup_join(clusters, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    doc_components = lookup_join(
        doc_fingerprints, materialize(component_lookup), ["fingerprint"]
    )
    return doc_components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash, then
    arbitrarily among rows with the same id and text.
    """
    doc_fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    representatives = clusters.groupBy("root").agg(F.min("first").alias("first"))
    representative_keys = materialize(
        representatives.select("first.id", "first.text_hash")
    )
    retained_docs = join_annotations(docs, representative_keys, document_key(), "semi")
    if doc_fingerprints.groupBy(*document_key()).count().filter("count > 1").isEmpty():
        return retained_docs
    key_col = unique_column_name(docs, "_key")
    return (
        retained_docs.withColumn(key_col, struct(*alias_columns(**document_key())))
        .dropDuplicates([key_col])
        .drop(key_col)
    )
