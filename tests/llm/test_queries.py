"""Tests for the queries, run with production settings on the stored corpus."""

import hashlib
import struct
import zlib

import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.test_simhash import reference_fingerprint
from tillbook.llm import queries
from tillbook.llm.__main__ import main


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    return dict(corpora.run_sql("SELECT doc_id, text FROM documents", folder)[1])


@pytest.mark.parametrize("name", ["repeated_passages", "nearest_vectors"])
def test_exact_queries_match_reference_sql(spark, folder, name):
    result_df = getattr(queries, name)(spark, str(folder))
    columns, rows = corpora.run_sql(getattr(queries, f"{name.upper()}_SQL"), folder)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)


def test_digests_match_reference_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.ENCODING_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert_same_rows(queries.token_round_trip(spark, str(folder)).collect(), expected)


def test_cli_reuses_token_cache_across_runs(spark, folder, texts, tmp_path):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.COUNTING_TOKENIZER))
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    for cached in (False, True):
        output_path = f"{tmp_path}/{cached}"
        main(
            [
                "token-counts",
                str(folder),
                output_path,
                "--cache-dir",
                f"{tmp_path}/cache",
            ]
        )
        assert_same_rows(
            spark.read.parquet(output_path).collect(),
            [(*row, cached) for row in expected],
        )


def test_fingerprints_are_formatted_as_unsigned_hex(spark, folder, texts):
    actual = (
        queries.simhash_groups(spark, str(folder))
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert dict(actual) == {
        doc_id: f"{reference_fingerprint(text):016x}" for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "query, label, folds, fold, least_f1",
    [
        (queries.quality_scores, "quality", 5, 0, 0.99),
        (queries.toxicity_scores, "toxic", 4, 2, 0.95),
    ],
)
def test_classifiers_meet_min_f1_on_held_out_fold(
    spark, data_root, tmp_path, query, label, folds, fold, least_f1
):
    # Flip the held-out labels to detect leakage: a model trained on them would score poorly.
    labels_df = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    true_labels = dict(labels_df.select("doc_id", label).collect())
    held_out_ids = {
        doc_id
        for doc_id in true_labels
        if zlib.crc32(str(doc_id).encode()) % folds == fold
    }
    flipped_label = when(col("doc_id").isin(held_out_ids), 1 - col(label)).otherwise(
        col(label)
    )
    labels_df.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )

    rows = query(spark, str(tmp_path)).collect()
    assert {
        row.doc_id for row in rows if row.held_out
    } & true_labels.keys() == held_out_ids
    predicted = {row.doc_id for row in rows if row.predicted} & held_out_ids
    actual = {doc_id for doc_id in held_out_ids if true_labels[doc_id]}
    assert 2 * len(predicted & actual) / (len(predicted) + len(actual)) >= least_f1
