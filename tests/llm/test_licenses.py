"""The license notices in this file are embedded in synthetic test data and grant no license."""

import random

import pyarrow as pa
import pytest

from tests.llm import corpora
from tillbook.llm import licenses
from tillbook.llm.arrays import split_tokens
from tillbook.llm.license_templates import LICENSE_TEXTS, TEMPLATES


@pytest.fixture(scope="module")
def index():
    return licenses.TemplateIndex(TEMPLATES, threshold=0.8, rows=2, recall=0.9999)


def find_license_matches(index, texts):
    matches = index.scan(pa.array(texts))
    return [
        [tuple(match.values()) for match in doc_matches]
        for doc_matches in matches.to_pylist()
    ]


def test_band_count_is_minimal_for_target_recall():
    bands = licenses.min_bands_for_recall(0.25, 2, 0.9999)
    assert 1 - (1 - 0.25**2) ** bands >= 0.9999 > 1 - (1 - 0.25**2) ** (bands - 1)


def test_detects_every_template_at_every_offset(index):
    rng = random.Random(5)
    cases = [(spdx, text, offset) for spdx, text in TEMPLATES for offset in range(6)]
    texts = [
        f"{corpora.generate_text(rng, n)} {t} {corpora.generate_text(rng, n % 3)}"
        for _, t, n in cases
    ]
    for (spdx, _, offset), matches in zip(cases, find_license_matches(index, texts)):
        assert [(name, start, score) for name, start, _, score in matches] == [
            (spdx, offset, 1.0)
        ]


def test_candidate_retrieval_matches_brute_force(index):
    rng, texts = random.Random(6), []
    for _, license_text in LICENSE_TEXTS * 8:
        words = license_text.split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = rng.choice(
                ["", "Example Corp", "changed"]
            )
        texts.append(f"{corpora.generate_text(rng, 50)}\n# {' '.join(words).upper()}")
    all_template_ids = range(len(TEMPLATES))
    shingles = [
        licenses._hash_shingles(split_tokens(pa.array([text]))) for text in texts
    ]
    expected = [
        index.matches(doc_shingles, all_template_ids) for doc_shingles in shingles
    ]
    assert find_license_matches(index, texts) == expected
    assert (
        sum(0.8 <= match[3] < 1 for doc_matches in expected for match in doc_matches)
        > 20
    )


def test_word_overlap_alone_does_not_match(index):
    fragmented_notice = f" {corpora.generate_text(random.Random(7), 40)} ".join(
        LICENSE_TEXTS[-2][1].split(",")
    )
    texts = [
        fragmented_notice,
        "all rights",
        "reserved",
        "She worked under the MIT professor's license.",
    ]
    assert find_license_matches(index, texts) == [[], [], [], []]


def test_detects_all_consecutive_notices(index):
    (matches,) = find_license_matches(
        index, ["Released under the MIT License.\n" * 5_000]
    )
    assert matches == [("MIT", 1 + 5 * i, 4, 1.0) for i in range(5_000)]


def test_handles_edge_case_rows_and_notices_at_end_of_long_text(spark):
    rows = corpora.make_edge_case_rows()
    notices = "\n“Released under the MIT License.” Licensed under CC BY-NC-SA 4.0."
    rows.append((99, f"{dict(rows)[50]}{notices} ALL RIGHTS RESERVED"))
    docs = corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows))
    scanned = licenses.scan_licenses(docs).collect()
    assert len(scanned) == len(rows)
    corpora.assert_conflicting_columns_preserved(scanned, ["matches", "licenses"])
    assert {row.doc_id: row.licenses for row in scanned if row.matches != []} == {
        99: ["CC-BY-NC-SA-4.0", "LicenseRef-All-Rights-Reserved", "MIT"]
    }
    assert licenses.scan_licenses(docs.limit(0)).collect() == []
    assert (
        licenses.scan_licenses(corpora.create_documents_df(spark, [(1, None)]))
        .first()
        .licenses
        == []
    )


def test_rejects_templates_below_minimum_length(spark):
    with pytest.raises(ValueError, match="words"):
        licenses.scan_licenses(
            corpora.create_documents_df(spark, []), [("X", "public domain")]
        )
