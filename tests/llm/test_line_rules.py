import random
from collections import Counter

from tests.llm import corpora
from tillbook.llm.line_rules import RuleThresholds, apply_line_rules

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = corpora.split_on_whitespace(text)
    lines = [line for line in text.split("\n") if corpora.split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def test_metrics_match_brute_force(spark):
    rng = random.Random(16)
    parts = ["a ", "b ", "c. ", "#", "<|>", "\n", "\n", "é\t", "😀", "\r\n"]
    texts = ["".join(rng.choices(parts, k=i % 150)) for i in range(450)]
    rows = corpora.make_edge_case_rows() + list(
        enumerate([*texts, "a a a", "a a a a", "x " * 50_000])
    )
    result = apply_line_rules(
        corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows))
    ).collect()
    assert len(result) == len(rows)
    corpora.assert_conflicting_columns_preserved(result, ["n_words", "kept"])
    for row in result:
        assert [row[name] for name in METRIC_COLUMNS] == reference_metrics(
            row.text or ""
        )
        assert row.kept is False or not row.base_failed


def test_removes_only_failing_lines(spark):
    body, extra_text = (
        corpora.generate_text(random.Random(seed), 300) for seed in (17, 18)
    )
    valid_lines = [
        body,
        "",
        "Is it “over?”",
        "Tom & Jerry.",
        f"{extra_text} We use cookies to bake",
        "終わり。",
    ]
    navigation = ["Home | Shop | About us | Jobs.", "» Read more..."]
    boilerplate = ["This site uses COOKIES.", "© 2020. All rights reserved."]
    punctuation = ["A heading", "BUY!! IT!! NOW!!", "cheap### pills$$$ here."]
    lines = [
        *navigation,
        *valid_lines[:3],
        *boilerplate,
        *valid_lines[3:],
        *punctuation,
    ]
    row = apply_line_rules(
        corpora.create_documents_df(spark, [(1, "\n".join(lines))])
    ).first()
    assert row.clean_text == "\n".join(valid_lines) and row.kept
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 2, 3)
    assert row.lost_chars == len(
        "".join(navigation + boilerplate + punctuation).replace(" ", "")
    )


def test_max_loss_threshold_is_inclusive(spark):
    docs = corpora.create_documents_df(
        spark, [(1, "abc\nabc def."), (2, "abcd\nabc def."), (3, None)]
    )
    result_df = apply_line_rules(docs, RuleThresholds(min_words=2, max_loss=0.3))
    assert sorted(result_df.select("doc_id", "kept").collect()) == [
        (1, True),
        (2, False),
        (3, False),
    ]
    assert apply_line_rules(docs.limit(0)).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    plan = corpora.get_executed_plan(apply_line_rules(docs).where("kept"))
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
    assert plan.count("sort_array") == 1
