import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tillbook.llm import toxicity

# Synthetic insults for the tests.
INSULTS = ["grobnik", "snarg", "flümmox", "zorch"]


def reference_segments(scores, offset=0):
    """Find the maximum-sum segment (shortest on ties), then recurse to its left and right."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (offset + a, b - a, sum(scores[a:b]))
    return [
        *reference_segments(scores[:a], offset),
        best,
        *reference_segments(scores[b:], offset + b),
    ]


def test_maximal_segments_match_brute_force():
    rng = random.Random(9)
    for _ in range(500):
        scores = rng.choices([-2, -2, -2, -2, 1, 2, 3, 5], k=rng.randint(0, 30))
        hits = [n for n, score in enumerate(scores) if score > 0]
        actual = toxicity.find_maximal_segments(hits, [scores[n] for n in hits], -2)
        assert actual == reference_segments(scores)


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(10), []
    for doc_id in range(900):
        words = corpora.generate_text(rng, rng.randint(10, 150)).split()
        for _ in range(rng.randint(2, 4) * (doc_id % 6 == 0)):
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words), int(doc_id % 6 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


@pytest.fixture(scope="module")
def model(corpus):
    return toxicity.fit_toxicity_model(corpus, corpus.filter("doc_id < 600"))


def test_classifies_held_out_documents(corpus, model):
    scored = model.score(corpus.filter("doc_id >= 600")).collect()
    assert sum((row.score >= 0.3) != row.label for row in scored) <= 2
    assert sum(bool(row.passages) for row in scored if not row.label) <= 0.05 * len(
        scored
    )


def test_finds_all_toxic_passages_in_long_document(spark, model):
    filler = corpora.generate_text(random.Random(11), 30_000)
    text = f"{filler} «GROBNIK», you snarg zorch! {filler} Flümmox—zorch snarg"
    row = model.score(corpora.create_documents_df(spark, [(1, text)])).first()
    assert [(p.start, p.tokens) for p in row.passages] == [(30_000, 4), (60_004, 3)]
    assert row.score > 0.9


def test_lexicon_excludes_rare_words_from_duplicate_toxic_documents(spark, corpus):
    rare_words = [f"rare{number}" for number in range(400)]
    duplicates = [
        (1_000 + n, f"{' '.join(rare_words)} snarg zorch", 1) for n in range(12)
    ]
    examples = corpus.union(spark.createDataFrame(duplicates, corpus.schema))
    lexicon = toxicity.fit_toxicity_model(examples, examples).lexicon
    terms = {term.decode() for term in lexicon.terms.to_pylist()}
    assert terms & {*rare_words, *INSULTS} == set(INSULTS)
    assert lexicon.scan(pa.array([" ".join(rare_words)])).field(
        "segments"
    ).to_pylist() == [[]]


def test_flags_unseen_forms_of_toxic_stem_but_not_similar_stems(spark):
    rng, rows = random.Random(12), []
    for doc_id in range(200):
        # Each synthetic word is unique; non-toxic words share a four-letter prefix with the insults.
        stem = "blörgat" if doc_id % 8 == 0 else "blörwen"
        forms = " ".join(
            f"{stem}{suffix}{doc_id}" for suffix in rng.sample("abcdefghij", 3)
        )
        rows.append(
            (doc_id, f"{corpora.generate_text(rng, 60)} {forms}", int(doc_id % 8 == 0))
        )
    examples = spark.createDataFrame(rows, "doc_id long, text string, label int")
    phrases = ["Blörgatum blörgat blörgatós", "Blörwenum blör blörwenós", "bl b"]
    unseen_rows = [
        (n, f"{corpora.generate_text(rng, 60)} {phrase}")
        for n, phrase in enumerate(phrases)
    ]
    scored = toxicity.fit_toxicity_model(examples, examples).score(
        corpora.create_documents_df(spark, unseen_rows)
    )
    assert [row.score >= 0.3 for row in sorted(scored.collect())] == [
        True,
        False,
        False,
    ]


def test_token_score_is_max_of_matching_terms():
    terms = pa.array(["snä-", "snärg-", "snärgle", "ox"], pa.large_binary())
    lexicon = toxicity.Lexicon(terms, np.array([1.0, 3.0, 2.0, 4.0]), -9.0)
    scans = lexicon.scan(
        pa.array(["snä", "snäp", "snärgle", "ox", "sn oxen", ""])
    ).to_pylist()
    log_odds = [[segment["log_odds"] for segment in scan["segments"]] for scan in scans]
    assert log_odds == [[1.0], [1.0], [3.0], [4.0], [], []]


def test_edge_case_rows_score_as_non_toxic(spark, model):
    rows = corpora.make_edge_case_rows()
    scored = model.score(
        corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows))
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score < 0.3 for row in scored)
    assert {row.score for row in scored if not row.text} == {
        min(row.score for row in scored)
    }
    corpora.assert_conflicting_columns_preserved(scored, ["score", "passages"])


def test_fit_handles_edge_case_rows_and_labels(spark):
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, corpora.make_edge_case_rows())
    )
    label_rows = [
        (0, 0),
        (1, 1),
        (3, None),
        (None, 1),
        (9, 7),
        (50, 0),
        (51, 1),
        (51, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, label int")
    model = toxicity.fit_toxicity_model(docs, labels)
    assert all(0 <= row.score <= 1 for row in model.score(docs).collect())


def test_empty_training_set_flags_nothing_as_toxic(corpus):
    model = toxicity.fit_toxicity_model(corpus.limit(0), corpus)
    assert {round(row.score, 9) for row in model.score(corpus).collect()} == {0.05}
    assert model.score(corpus.limit(0)).collect() == []
