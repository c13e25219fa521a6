"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet``
(doc_id, quality, toxic) and ``embeddings.parquet`` (vec_id, embedding). Tokenizer files are loaded
from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad, sha2, size, struct

from tillbook.functions.columns import alias_columns
from tillbook.llm import bpe, impact_search, mixing
from tillbook.llm.documents import (
    normalize_whitespace,
    sanitized_text,
    with_struct_fields,
    word_count,
)
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.line_rules import RULES, apply_line_rules
from tillbook.llm.quality_model import fit_quality_model
from tillbook.llm.simhash import near_duplicate_groups
from tillbook.llm.substrings import remove_repeats
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.toxicity import ToxicityModel, fit_toxicity_model
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import table_path

SCORE_THRESHOLD = 0.3
CONTEXT_TOKENS = 2048
COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
# (number of folds, index of the held-out fold)
QUALITY_FOLD = (5, 0)
TOXICITY_FOLD = (4, 2)

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to the tokenizer file ``name``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def _read_training_labels(
    spark: SparkSession, data_dir: str, column: str, fold: tuple[int, int]
) -> DataFrame:
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.filter(~_is_held_out(*fold)).select(
        "doc_id", col(column).alias("label")
    )


def _prediction_columns(fold: tuple[int, int]) -> list[Column]:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
    return alias_columns(
        doc_id="doc_id",
        held_out=_is_held_out(*fold),
        score="score",
        predicted=predicted,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, with 20% of labels held out."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(
        docs, _read_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    )
    return model.score(docs).select(*_prediction_columns(QUALITY_FOLD))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window.

    Pass ``cache_dir`` to reuse counts across runs; otherwise a new cache is used.
    """
    counts = count_tokens(
        read_documents(spark, data_dir),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
        cache_dir or new_scratch_path(spark, "token-cache"),
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of all words, cycling source weights 5, 2 and 1, capped at two epochs."""
    sized_docs = with_struct_fields(
        docs, struct(word_count(sanitized_text()).alias("size"))
    )
    return mixing.plan_mix(
        sized_docs, mixing.cycled_weights([5, 2, 1]), share=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_production_mix(read_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "offset"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their match positions."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.select(
        "doc_id", size("matches").alias("n_matches"), "licenses", "matches"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and output text digest."""
    deduplicated = remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(normalize_whitespace(sanitized_text()), 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "longest_repeat"
    )


REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, length, md5(array_to_string(words[place:place + length - 1], ' ')) AS seen
    FROM split, (SELECT 20 << range AS length FROM range(20)),
         range(1, len(words) - length + 2) AS starts(place)),
compared AS (
    SELECT *, count(*) OVER same AS copies, row_number() OVER (same ORDER BY doc_id, place) AS turn
    FROM windows WINDOW same AS (PARTITION BY seen)),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place
    FROM compared WHERE length = 20 AND turn > 1),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id),
longest AS (SELECT doc_id, max(length) AS length FROM compared WHERE copies > 1 GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256, coalesce(length, 0)::INT AS longest_repeat
FROM split LEFT JOIN kept USING (doc_id) LEFT JOIN longest USING (doc_id)
"""


def fit_production_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus with 25% of labels held out."""
    labels = _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    return fit_toxicity_model(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    scored = fit_production_toxicity_model(spark, data_dir).score(
        read_documents(spark, data_dir)
    )
    return scored.select(*_prediction_columns(TOXICITY_FOLD), "passages")


def with_round_trip_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add ``packed_ids``, the token count, and digests of the token ids and the decoded text."""
    derived_columns = {
        "n_tokens": expr("length(packed_ids) DIV 4"),
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded_text", 256),
    }
    encoded = bpe.round_trip(docs, tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir))
    return encoded.withColumns(derived_columns).drop("decoded_text")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    encoded = with_round_trip_digests(read_documents(spark, data_dir), tokenizer_dir)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by fixed-point inner product for every 100th ``vec_id``."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vector = impact_search.to_fixed_point(col("embedding"), 1024).alias("vector")
    vectors = with_struct_fields(embeddings, struct(vector))
    return impact_search.build_index(vectors).search(
        vectors.filter("vec_id % 100 = 0"), k=10
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, removed line counts per rule, and ``kept`` flag."""
    return apply_line_rules(read_documents(spark, data_dir)).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *["base_failed", "kept", "lost_chars", *(f"n_{rule}_lines" for rule in RULES)],
    )
