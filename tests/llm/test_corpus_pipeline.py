import os
import random
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.llm.test_toxicity import INSULTS
from tillbook.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = corpora.generate_text(random.Random(18), 55)
TOXIC = set(range(100, 400, 5))
COPIES = {500, 501}


def write_corpus(spark, data_dir, rows, labels):
    document_rows = [
        (doc_id, text, None, doc_id and f"s{doc_id % 4}", text and len(text) or None)
        for doc_id, text in rows
    ]
    docs = corpora.with_conflicting_columns(
        spark.createDataFrame(document_rows, DOCUMENTS_SCHEMA)
    )
    docs.coalesce(2).write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.coalesce(1).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(19)
    texts = {doc_id: corpora.generate_text(rng, 120) for doc_id in range(100, 400)}
    texts |= {
        doc_id: f"{texts[doc_id]} {' '.join(rng.sample(INSULTS, 3))}"
        for doc_id in TOXIC
    }
    texts |= {doc_id: f"{texts[doc_id]}\n{PASSAGE}" for doc_id in (100, 102, 103, 104)}
    texts |= {500: texts[101], 501: texts[101].replace("ka", "KA")}
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(100, 350)]
    rows = corpora.make_edge_case_rows(5_000)[1:] + list(texts.items())
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, near_deduped, substring_deduped, mixed, encoded = results = [
        df.collect() for df in stage_dfs
    ]
    id_counts = [Counter(row.doc_id for row in rows) for rows in results]

    assert set(id_counts[0] - id_counts[1]) == TOXIC
    assert {
        doc_id for doc_id in id_counts[1] - id_counts[2] if doc_id and doc_id >= 100
    } == COPIES and id_counts[2][51] == 2
    assert id_counts[3] == id_counts[2] and [
        row.doc_id for row in substring_deduped if PASSAGE in (row.text or "")
    ] == [102]
    word_counts = [
        sum(len(corpora.split_on_whitespace(row.text)) for row in rows)
        for rows in (substring_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=3)
    assert all(row.n_chars == len(row.text) for row in mixed)
    corpora.assert_conflicting_columns_preserved(mixed, [])
    assert id_counts[5] == id_counts[4] and all(
        4 * row.n_tokens == len(row.packed_ids) > 0 for row in encoded
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_runs_without_package_installed_on_executors(folder, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from tillbook.session import get_session
settings = {{"master": "local[2]", "ui.enabled": "false", "sql.shuffle.partitions": "2"}}
spark = get_session(settings={{"spark." + key: value for key, value in settings.items()}})
assert len(corpus_pipeline.run(spark, {folder!r}).collect()) > 300
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", script]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=600)
