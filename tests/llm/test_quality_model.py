import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tillbook.llm import quality_model


def make_labelled_rows():
    """Yield synthetic prose (label 1) and all-caps, repetitive or pipe-delimited text (label 0)."""
    rng = random.Random(0)
    corruptions = [
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(word for word in words[:4] for _ in range(15)),
        " | ".join,
    ]
    for doc_id in range(400):
        text = corpora.generate_text(rng, rng.randint(20, 90))
        is_high_quality = doc_id % 4 > 0
        yield doc_id, (
            text if is_high_quality else rng.choice(corruptions)(text.split())
        ), int(is_high_quality)


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(
        list(make_labelled_rows()), "doc_id long, text string, label int"
    )


@pytest.fixture(scope="module")
def model(corpus):
    return quality_model.fit_quality_model(
        corpus, corpus.filter("doc_id < 300"), steps=3_000
    )


def test_classifies_held_out_documents_accurately(corpus, model):
    scored = model.score(corpus.filter("doc_id >= 300")).collect()
    assert sum((row.score >= 0.3) == row.label for row in scored) >= 97


def test_fit_is_independent_of_partitioning(corpus, model):
    repartitioned_df = corpus.repartition(5)
    retrained_model = quality_model.fit_quality_model(
        repartitioned_df, repartitioned_df.filter("doc_id < 300"), steps=3_000
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_emits_one_feature_per_word_bigram_and_char_ngram():
    texts = [text or "" for text in corpora.EDGE_CASE_TEXTS]
    counts = [
        np.diff(offsets)
        for _, offsets in quality_model.hashed_features(pa.array(texts), 19)
    ]
    for text, actual_counts in zip(texts, zip(*counts)):
        words = corpora.split_on_whitespace(text)
        ngram_counts = [
            sum(max(len(word) + 3 - n, 0) for word in words) for n in (3, 4, 5)
        ]
        assert list(actual_counts) == [
            len(words),
            max(len(words) - 1, 0),
            *ngram_counts,
        ]


def test_scores_equal_softmax_of_mean_embedding(spark, model):
    rows = corpora.make_edge_case_rows()
    scored = model.score(
        corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows))
    ).collect()
    assert len(scored) == len(rows)
    corpora.assert_conflicting_columns_preserved(scored, ["score"])
    for row in scored:
        feature_groups = quality_model.hashed_features(pa.array([row.text or ""]), 19)
        vectors = model.embeddings[
            np.concatenate(
                [feature_ids.astype(int) for feature_ids, _ in feature_groups]
            )
        ]
        mean_embedding = vectors.sum(axis=0, dtype=float) / max(len(vectors), 1)
        exp_logits = np.exp(mean_embedding @ model.weights + model.biases)
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_sampling_respects_row_and_byte_limits_without_truncating_texts(corpus):
    texts = {text for _, text, _ in make_labelled_rows()}
    assert (
        quality_model.sample_training_data(corpus, corpus, 25, 1 << 20, 0).num_rows
        == 25
    )
    sample = quality_model.sample_training_data(corpus, corpus, 400, 20_000, 0)[
        "text"
    ].to_pylist()
    assert 19_000 < sum(len(text.encode()) for text in sample) <= 20_000
    assert set(sample) <= texts


def test_fit_handles_edge_case_rows_and_labels(spark):
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, corpora.make_edge_case_rows(2_000))
    )
    label_rows = [
        (0, 0),
        (1, 0),
        (3, None),
        (None, 1),
        (9, 7),
        (50, 1),
        (51, 1),
        (51, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    scored = (
        quality_model.fit_quality_model(docs, labels_df, steps=500)
        .score(docs)
        .collect()
    )
    assert all(row.score > 0.9 for row in scored if row.doc_id == 51)
    assert all(row.score < 0.3 for row in scored if not row.text)


def test_all_scores_are_one_half_without_training_data(corpus):
    model = quality_model.fit_quality_model(corpus.limit(0), corpus)
    assert {row.score for row in model.score(corpus).collect()} == {0.5}
    assert model.score(corpus.limit(0)).collect() == []
