"""Shared column expressions and joins for document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
    xxhash64,
)

from tillbook.operators.joins import fits_broadcast
from tillbook.sources.scratch import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
WORD_PATTERN = f"{NON_WHITESPACE_PATTERN}+"
MAX_DOC_ID = 2**63 - 1
# Keeps the broadcast hash table of IDs and labels under 100 MB.
MAX_BROADCAST_LABELS = 2_000_000


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    # Match any whitespace run except a single space, which needs no replacement.
    return trim(
        regexp_replace(
            text, f"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}++|(?<! ))", " "
        )
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, evaluating the struct once per row.

    Wrapping the struct in ``explode`` prevents the optimizer from inlining an expensive
    expression into every filter and projection that references one of its fields.
    """
    temp_name = unique_column_name(df, "_record")
    struct_df = df.withColumn(temp_name, explode(array(struct_col)))
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def apply_preserving_columns(
    docs_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters or duplicates rows or edits text, keeping the input columns.

    Columns other than ``doc_id``, ``text`` and ``source`` are temporarily renamed so the transform
    cannot overwrite them. ``n_chars`` is updated for rows whose text length changed.
    """
    exposed_columns = ("doc_id", "text", "source")
    aliases = [
        name if name in exposed_columns else f"_{i}"
        for i, name in enumerate(docs_df.columns)
    ]
    result_df = transform(
        docs_df.toDF(*aliases).withColumn("_length", F.length("text"))
    )
    if "n_chars" in docs_df.columns:
        name = aliases[docs_df.columns.index("n_chars")]
        length = F.length("text")
        n_chars = when(length != col("_length"), length).otherwise(col(name))
        result_df = result_df.withColumn(name, n_chars)
    return result_df.select(*aliases).toDF(*docs_df.columns)


def document_key() -> dict[str, Column]:
    """Return the composite document key: ``id`` (``MAX_DOC_ID`` if null) and ``text_hash``."""
    return {
        "id": coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)),
        "text_hash": xxhash64(sanitized_text()),
    }


def join_annotations(
    docs_df: DataFrame,
    annotations_df: DataFrame,
    join_keys: dict[str, Column],
    how: str,
) -> DataFrame:
    """Join documents to a narrow, materialized annotation table with at most one row per join key.

    Small tables are broadcast. Large ones are the build side of a shuffle hash join, which avoids
    sorting the document text.
    """
    right_names = {
        name: unique_column_name(docs_df, f"_their_{name}") for name in join_keys
    }
    left_names = {
        name: unique_column_name(docs_df, f"_our_{name}") for name in join_keys
    }
    hinted_df = (
        broadcast(annotations_df)
        if fits_broadcast(annotations_df)
        else annotations_df.hint("shuffle_hash")
    )
    keyed_df = docs_df.withColumns(
        {left_names[name]: expr for name, expr in join_keys.items()}
    )
    join_conditions = [
        col(left_names[name]) == col(right_names[name]) for name in join_keys
    ]
    joined_df = keyed_df.join(
        hinted_df.withColumnsRenamed(right_names), join_conditions, how
    )
    return joined_df.drop(*left_names.values(), *right_names.values())


def resolve_labels(labels_df: DataFrame) -> DataFrame:
    """Keep only 0 and 1 labels and deduplicate by ``doc_id``, resolving conflicts to 1."""
    valid_df = labels_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_df.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def get_labelled_texts(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Inner join documents to validated labels, returning ``doc_id``, ``text`` and ``label``."""
    materialized_df = materialize(labels_df)
    hinted_df = materialized_df.hint(
        "broadcast"
        if materialized_df.count() <= MAX_BROADCAST_LABELS
        else "shuffle_hash"
    )
    return docs_df.select("doc_id", sanitized_text().alias("text")).join(
        hinted_df, "doc_id"
    )
