"""Line-level quality filters implemented with built-in Spark functions only.

Each line is checked against navigation, boilerplate and punctuation rules. Failing lines are
removed, and a document is rejected if too much of its text is removed. All processing uses array
functions within a row, so there is no shuffle and the cost per text is that of sorting its words.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    col,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillbook.functions.columns import alias_columns
from tillbook.llm.documents import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    sanitized_text,
    with_struct_fields,
    extract_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
# Terminal punctuation, optionally followed by closing quotes and brackets.
SENTENCE_END_PATTERN = "[.!?…。！？؟।][\"'”’»)\\]]*"
# Separators between menu or breadcrumb entries.
MENU_SEPARATORS = ("|", "/", ">", ">>", "»", "›", "•", "·", "::")
# Link and button labels, matched only when they make up the whole line.
MENU_ENTRIES = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "previous",
    "read more",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal footers, consent banners and placeholder text.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)
RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the document-level and line-level quality rules."""

    # Minimum words per document, and the maximum percentage of them in repeated trigrams.
    min_words: int = 50
    max_repeat_percent: int = 50
    # Maximum fraction of a document's word characters that the line rules may remove.
    max_loss: float = 0.3
    # Lines with at least this many words are paragraphs, which may end mid-sentence or contain
    # a boilerplate phrase.
    paragraph_words: int = 25
    # Per-word limits on a line's separators, and on its symbols and repeated punctuation.
    max_separators: float = 0.15
    max_symbols: float = 0.5


def _bind(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even with repeated or nested references."""
    return transform(array(value), lambda x: func(x))[0]


def _count_characters(words: Column) -> Column:
    return length(array_join(words, "")).cast("long")


def _evaluate_line(line: Column, words: Column, thresholds: RuleThresholds) -> Column:
    """Return a struct of ``line``, ``words`` and ``fails`` (the first failed rule, or null)."""
    num_words = size(words)
    is_paragraph = num_words >= thresholds.paragraph_words
    menu_pattern, boilerplate_pattern, separator_pattern = (
        "|".join(map(re.escape, terms))
        for terms in (MENU_ENTRIES, BOILERPLATE, MENU_SEPARATORS)
    )

    num_separators = regexp_count(
        line,
        lit(f"{WHITESPACE_PATTERN}(?:{separator_pattern})(?={WHITESPACE_PATTERN})"),
    )
    is_menu_entry = ~is_paragraph & line.rlike(rf"(?iu)^\W*+(?:{menu_pattern})\W*+$")
    is_navigation = (
        num_separators > greatest(num_words * thresholds.max_separators, lit(1))
    ) | is_menu_entry
    is_boilerplate = ~is_paragraph & line.rlike(f"(?iu){boilerplate_pattern}")

    ends_sentence = element_at(words, -1).rlike(f"{SENTENCE_END_PATTERN}$")
    contains_sentence = is_paragraph & line.rlike(
        SENTENCE_END_PATTERN + WHITESPACE_PATTERN
    )
    num_symbols = regexp_count(line, lit(f"{SYMBOL_PATTERN}|[!?]{{2,}}"))
    is_noisy = num_symbols > greatest(num_words * thresholds.max_symbols, lit(1))
    has_bad_punctuation = ~(ends_sentence | contains_sentence) | is_noisy

    failed_rule = when(num_words == 0, lit(None).cast("string"))
    for rule, is_violated in zip(
        RULES, (is_navigation, is_boilerplate, has_bad_punctuation)
    ):
        failed_rule = failed_rule.when(is_violated, rule)
    return struct(*alias_columns(line=line, words=words, fails=failed_rule))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text."""
    num_trigrams = size(words) - 2
    shifted = [
        F.slice(words, shift + 1, num_trigrams).alias(name)
        for shift, name in enumerate("abc")
    ]
    trigrams = sort_array(
        arrays_zip(*shifted, sequence(lit(1), num_trigrams).alias("start"))
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def equals_next(index: Column) -> Column:
            a, b, c = (
                sorted_trigrams[index][name] == sorted_trigrams[index + 1][name]
                for name in "abc"
            )
            return c & b & a

        def get_pair_word_positions(index: Column) -> Column:
            starts = (sorted_trigrams[index + offset]["start"] for offset in (0, 1))
            return array(*[start + shift for start in starts for shift in range(3)])

        duplicate_indices = F.filter(sequence(lit(0), num_trigrams - 2), equals_next)
        return size(
            array_distinct(
                flatten(transform(duplicate_indices, get_pair_word_positions))
            )
        )

    return (
        when(num_trigrams >= 2, _bind(trigrams, count_covered_words))
        .otherwise(0)
        .cast("long")
    )


def _compute_text_metrics(text: Column, lines: Column, words: Column) -> Column:
    non_blank_lines = F.filter(
        lines["line"], lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    passing_lines = F.filter(lines, lambda line: line["fails"].isNull())
    failing_lines = F.filter(lines, lambda line: line["fails"].isNotNull())
    failure_counts = {
        f"n_{rule}_lines": size(lines) - size(array_remove(lines["fails"], rule))
        for rule in RULES
    }
    return struct(
        *alias_columns(
            n_words=size(words).cast("long"),
            word_chars=_count_characters(words),
            n_symbols=regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"),
            n_dup_lines=(
                size(non_blank_lines) - size(array_distinct(non_blank_lines))
            ).cast("long"),
            n_repeat_words=_count_repeated_trigram_words(words),
            **failure_counts,
            lost_chars=_count_characters(flatten(failing_lines["words"])),
            clean_text=array_join(passing_lines["line"], "\n"),
        )
    )


def apply_line_rules(
    docs: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Add ``clean_text`` (the passing lines), a ``kept`` flag and the underlying quality metrics.

    These metrics cover the full input text: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in repeated trigrams). ``base_failed`` flags texts that are too short
    or too repetitive. ``n_<rule>_lines`` counts the lines removed by each rule, and ``lost_chars``
    counts the code points in all removed words. A document is kept unless it is ``base_failed`` or
    the removed fraction exceeds ``max_loss``.

    Null text is treated as empty and rejected for having no words. Blank lines are preserved, and
    thresholds are inclusive. Only ``text`` is read, so duplicate rows get identical results. Empty
    input produces empty output.
    """

    def check_line(line: Column) -> Column:
        return _bind(
            extract_words(line), lambda words: _evaluate_line(line, words, thresholds)
        )

    def compute_metrics(text: Column) -> Column:
        def aggregate_lines(lines: Column) -> Column:
            return _bind(
                flatten(lines["words"]),
                lambda words: _compute_text_metrics(text, lines, words),
            )

        return _bind(transform(split(text, "\n"), check_line), aggregate_lines)

    num_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * num_words
    )
    base_failed = (num_words < thresholds.min_words) | is_repetitive
    should_keep = ~base_failed & (
        col("lost_chars") <= thresholds.max_loss * col("word_chars")
    )
    metrics_df = with_struct_fields(docs, _bind(sanitized_text(), compute_metrics))
    return metrics_df.withColumns({"base_failed": base_failed, "kept": should_keep})
