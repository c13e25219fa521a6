import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm import corpora
from tillbook.llm import substrings


def reference_remove_repeats(rows, window):
    tokenized = [
        (2**63 if n is None else n, corpora.split_on_whitespace(text))
        for n, text in rows
    ]

    def hash_windows(words, length):
        return [
            hash(tuple(words[n : n + length])) for n in range(len(words) - length + 1)
        ]

    earliest = {}
    for order, words in tokenized:
        for start, key in enumerate(hash_windows(words, window)):
            earliest[key] = min(earliest.get(key, (order, start)), (order, start))

    longest, length, candidates = [0] * len(rows), window, range(len(rows))
    while candidates:
        doc_hashes = {n: hash_windows(tokenized[n][1], length) for n in candidates}
        counts = Counter(key for hashes in doc_hashes.values() for key in hashes)
        candidates = [
            n for n in candidates if any(counts[key] > 1 for key in doc_hashes[n])
        ]
        for n in candidates:
            longest[n] = length
        length *= 2

    for (doc_id, text), (order, words), longest_repeat in zip(rows, tokenized, longest):
        repeat_starts = [
            n
            for n, key in enumerate(hash_windows(words, window))
            if earliest[key] < (order, n)
        ]
        removed = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        deduplicated = " ".join(
            word for n, word in enumerate(words) if n not in removed
        )
        yield doc_id, None if text is None else deduplicated, len(words), len(
            removed
        ), longest_repeat


def summary(row):
    normalized = (
        None if row.text is None else " ".join(corpora.split_on_whitespace(row.text))
    )
    return row.doc_id, normalized, row.n_words, row.n_removed, row.longest_repeat


def test_remove_repeats_matches_brute_force(unusual_spark):
    rng = random.Random(8)
    shared_words = corpora.generate_text(rng, 170).split()
    texts = [
        f"{corpora.generate_text(rng, n % 9)}\n{' '.join(shared_words[n : n + size])}\t"
        + corpora.generate_text(rng, 9)
        for n, size in enumerate([19, 20, 21, 39, 40, 90, 160, 5, 10] * 3)
    ]
    texts += ["la " * 45, "tick tock " * 11, *[corpora.generate_text(rng, 50)] * 30]
    ids = rng.sample(range(100, 400), len(texts))
    rows = corpora.make_edge_case_rows(30_000) + list(zip(ids, texts))
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(unusual_spark, rows)
    )
    result = substrings.remove_repeats(docs, block_bytes=6_000).collect()
    assert_same_rows(map(summary, result), reference_remove_repeats(rows, 20))
    corpora.assert_conflicting_columns_preserved(result, ["n_words"])
    assert {row.text for row in result if not row.n_removed} <= {
        text for _, text in rows
    }


@pytest.mark.parametrize("window", [1, 7])
def test_two_word_vocabulary_matches_brute_force(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 30)))) for n in range(12)]
    result = substrings.remove_repeats(
        corpora.create_documents_df(spark, rows), window, block_bytes=100
    )
    assert_same_rows(
        map(summary, result.collect()), reference_remove_repeats(rows, window)
    )


def test_preserves_whitespace_and_caps_longest_repeat(spark):
    rows = [(1, "a b c d e f g h"), (2, "first\n\nline a b c d e f g h last\tone\n")]
    result = substrings.remove_repeats(
        corpora.create_documents_df(spark, rows), window=4, longest=4
    )
    expected = [(*rows[0], 8, 0, 4), (2, "first\n\nline last\tone\n", 12, 8, 4)]
    assert sorted(result.collect()) == expected


def test_second_hash_resolves_window_hash_collisions():
    windows = [
        (7, 1, 5, 0),
        (7, 2, 1, 0),
        (7, 1, 3, 9),
        (7, 2, 1, 0),
        (7, 1, 3, 4),
        (2, 1, 9, 9),
    ]
    columns = dict(zip(["hash", "second_hash", "id", "start"], np.array(windows).T))
    groups = substrings._group_windows(columns)
    assert groups.group.tolist() == [1, 2, 1, 2, 1, 0]
    assert groups.later.tolist() == [True, False, True, False, False, False]
    assert groups.repeated.tolist() == [True] * 5 + [False]
    assert [windows[n] for n in groups.earliest] == [
        (2, 1, 9, 9),
        (7, 1, 3, 4),
        (7, 2, 1, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        substrings.remove_repeats(corpora.create_documents_df(spark, [])).collect()
        == []
    )
