"""Detect toxic passages as maximal-scoring segments of token log-odds.

1. Estimate each token's toxic vs. clean log-odds under a Dirichlet prior (Monroe, Colaresi and
   Quinn, 2008). A token's terms are the token itself and its stems, and it takes the highest score
   among them, so rare and unseen inflections share the statistics of their stem. Tokens with no
   significant association with toxic text, or whose association is explained by other tokens, are
   pooled into a background term with slightly negative log-odds.
2. Find all maximal-scoring segments of a text in a linear-time scan (Ruzzo and Tompa, 1999), so a
   short insult is not diluted by a long document.
3. Fit the null distribution on the clean examples. In clean text, segment scores have an
   exponential tail and their maximum follows an extreme-value distribution (Karlin and Altschul,
   1990). This gives each segment a p-value: the probability that a clean text of the same length
   contains a segment scoring at least as high.
4. Sum the surprisal of a text's significant segments and convert it to a probability with a
   logistic calibration curve fitted to the examples.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    concat,
    count,
    exp,
    explode,
    expm1,
    greatest,
    length,
    lit,
    log1p,
    size,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tillbook.functions.columns import alias_columns
from tillbook.llm.arrays import (
    map_text_chunks,
    to_byte_buffer,
    iter_chunks,
    split_tokens,
)
from tillbook.llm.documents import (
    get_labelled_texts,
    unique_column_name,
    resolve_labels,
    sanitized_text,
    with_struct_fields,
)
from tillbook.sources.scratch import materialize, scratch_scope

SCAN_SCHEMA = (
    "n_tokens long, segments array<struct<start: int, tokens: int, log_odds: double>>"
)
_SEGMENT_TYPE = pa.struct(
    [("start", pa.int32()), ("tokens", pa.int32()), ("log_odds", pa.float64())]
)
CHUNK_BYTES = 4 << 20
# A stem is a token prefix of one of these lengths, plus a marker that never occurs in a token.
STEM_LENGTHS, STEM_MARK = range(3, 9), "-"
ATTRIBUTION_PER_TEXT = 10
# Maximum number of word forms that a single text can contribute to a stem's count.
FORMS_PER_TEXT = 5
# Background tokens must have a negative score, otherwise a segment would never end.
MIN_PENALTY = 1e-3
# Weight, in pseudo-segments, of the prior decay rate of 1 (the tail decay of true log-odds).
PRIOR_SEGMENTS = 20
# Prior slope and intercept of the calibration curve: a 5% probability for any text.
PRIOR_CURVE = (0.0, math.log(0.05 / 0.95))

log = logging.getLogger(__name__)


def find_maximal_segments(
    positions: list[int], scores: list[float], background: float
) -> list[tuple[int, int, float]]:
    """Return the start, length and score of all maximal-scoring segments in linear time.

    The tokens at ``positions`` have the positive ``scores``, and all others score ``background``.
    """
    # Each entry holds a segment's start, end, cumulative scores before and after it, and the
    # index of the nearest earlier segment that starts from a lower cumulative score.
    stack: list[tuple[int, int, float, float, int]] = []
    total, end = 0.0, 0
    for start, score in zip(positions, scores):
        low = total + (start - end) * background
        total, end = low + score, start + 1
        prev_idx = len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= total:
                break
            merge_idx = prev_idx
            start, _, low, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((start, end, low, total, prev_idx))
    return [(start, end - start, high - low) for start, end, low, high, _ in stack]


def _find_strongest_terms(
    tokens: pa.Array, terms: pa.Array, term_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and score of each token's top-scoring term, or -1 and 0 if none matches.

    Ties go to the longest term, which generalises least to unseen tokens.
    """
    full_tokens = tokens.cast(pa.large_string())
    stems = [
        pc.utf8_replace_slice(full_tokens, n, full_tokens.nbytes + n, STEM_MARK)
        for n in STEM_LENGTHS
    ]
    matches = pc.index_in(
        pa.concat_arrays([full_tokens, *reversed(stems)]).cast(terms.type), terms
    )
    term_ids = matches.fill_null(-1).to_numpy().reshape(len(stems) + 1, len(tokens))
    padded_scores = np.append(term_scores, 0.0)
    best_ids = term_ids[padded_scores[term_ids].argmax(axis=0), np.arange(len(tokens))]
    return best_ids, padded_scores[best_ids]


@dataclass(frozen=True)
class Lexicon:
    """Positive log-odds for toxic terms, and background log-odds for all other tokens."""

    terms: pa.Array
    log_odds: np.ndarray
    background: float

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the token count and maximal-scoring segments of each text."""
        tokens = split_tokens(texts)
        encoded = tokens.strings.dictionary_encode()
        _, log_odds = _find_strongest_terms(
            encoded.dictionary, self.terms, self.log_odds
        )
        token_ids = encoded.indices.to_numpy()
        hits = np.flatnonzero((log_odds > 0).take(token_ids))
        hit_offsets = np.searchsorted(hits, tokens.bounds)
        positions = (
            hits - np.repeat(tokens.bounds[:-1], np.diff(hit_offsets))
        ).tolist()
        scores = log_odds[token_ids[hits]].tolist()
        segments = [
            find_maximal_segments(
                positions[start:end], scores[start:end], self.background
            )
            for start, end in pairwise(hit_offsets.tolist())
        ]
        columns = [tokens.counts, pa.array(segments, pa.list_(_SEGMENT_TYPE))]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "segments"])


def _scan_text(lexicon: Lexicon) -> Column:
    return map_text_chunks(
        sanitized_text(),
        lambda chunks: map(lexicon.scan, chunks),
        SCAN_SCHEMA,
        CHUNK_BYTES,
    )


@dataclass(frozen=True)
class CleanScoreTail:
    """Exponential tail of the segment score distribution in clean text.

    The expected number of segments per token scoring above s is
    ``rate * exp(-decay * (s - floor))``.
    """

    rate: float
    decay: float
    floor: float
    significance: float

    def rated(self, scan: Column) -> Column:
        """Return the segments, each with a ``p_value`` against clean text of the same length."""

        def with_p_value(segment: Column) -> Column:
            tail = exp(-self.decay * (segment["log_odds"] - self.floor))
            return segment.withField(
                "p_value", -expm1(-self.rate * scan["n_tokens"] * tail)
            )

        return transform(scan["segments"], with_p_value)

    def passages(self, scan: Column) -> Column:
        """Return the statistically significant segments."""
        return F.filter(
            self.rated(scan), lambda segment: segment["p_value"] <= self.significance
        )

    def evidence(self, scan: Column) -> Column:
        """Return log1p of the passages' total surprisal, falling back to the top segment's."""

        def surprisal(segment: Column) -> Column:
            return -F.log(greatest(segment["p_value"], lit(1e-300)))

        total_surprisal = aggregate(
            self.passages(scan), lit(0.0), lambda acc, x: acc + surprisal(x)
        )
        return log1p(
            greatest(total_surprisal, array_max(transform(self.rated(scan), surprisal)))
        )


@dataclass(frozen=True)
class CalibrationCurve:
    """Logistic curve with lower asymptote ``unexplained``, the toxic rate at zero evidence."""

    slope: float
    intercept: float
    unexplained: float

    def chance(self, evidence: Column) -> Column:
        """Return the probability that a text is toxic given its evidence."""
        sigmoid = 1 / (1 + exp(-self.slope * evidence - self.intercept))
        return 1 - (1 - self.unexplained) * (1 - sigmoid)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining a lexicon, its null distribution and a calibration curve."""

    lexicon: Lexicon
    tail: CleanScoreTail
    curve: CalibrationCurve

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is toxic, and its significant ``passages``.

        Each passage has a zero-based ``start``, a length in ``tokens`` (alphanumeric runs),
        ``log_odds`` and a ``p_value``. Scoring uses the full ``text`` and no other column, so
        identical texts and duplicate rows get the same score. A null or empty text has no passages
        and gets the minimum score. Empty input produces empty output.
        """
        scan_col = unique_column_name(docs, "_scan")
        scanned_df = with_struct_fields(
            docs, struct(_scan_text(self.lexicon).alias(scan_col))
        )
        score = self.curve.chance(self.tail.evidence(col(scan_col)))
        output_columns = {"score": score, "passages": self.tail.passages(col(scan_col))}
        return scanned_df.withColumns(output_columns).drop(scan_col)


def _iter_token_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each chunk, its vocabulary, and the index arrays of its distinct (row, token) pairs."""
    for batch in batches:
        for chunk in iter_chunks(
            batch, to_byte_buffer(batch["text"])[1][:-1], CHUNK_BYTES
        ):
            tokens = split_tokens(chunk["text"])
            encoded = tokens.strings.dictionary_encode()
            vocab_size = max(len(encoded.dictionary), 1)
            pairs = pc.unique(
                pa.array(tokens.owners * vocab_size + encoded.indices.to_numpy())
            )
            yield chunk, encoded.dictionary.cast(pa.binary()), *np.divmod(
                pairs.to_numpy(), vocab_size
            )


def _token_counts(examples: DataFrame) -> DataFrame:
    """Compute each ``token``'s document frequency in the ``toxic`` and ``clean`` examples."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, vocab, row_ids, token_ids in _iter_token_occurrences(batches):
            labels = chunk["label"].to_numpy()[row_ids]
            clean, toxic = (
                np.bincount(token_ids[labels == n], None, len(vocab)) for n in (0, 1)
            )
            yield pa.record_batch({"token": vocab, "toxic": toxic, "clean": clean})

    partial_counts = examples.mapInArrow(
        count_tokens, "token binary, toxic long, clean long"
    )
    return partial_counts.groupBy("token").agg(
        *alias_columns(toxic=F.sum("toxic"), clean=F.sum("clean"))
    )


def _term_counts(token_counts: DataFrame) -> DataFrame:
    """Return counts per ``term``: the union of the token counts and their sums by stem."""
    token = col("token").cast("string")
    stems = [concat(substring(token, 1, n), lit(STEM_MARK)) for n in STEM_LENGTHS]
    stemmed_df = token_counts.filter(length(token) >= min(STEM_LENGTHS))
    stemmed_df = stemmed_df.withColumn("stem", explode(array_distinct(array(*stems))))
    by_stem = stemmed_df.groupBy(col("stem").cast("binary").alias("term"))
    stem_counts = by_stem.agg(
        *alias_columns(toxic=F.sum("toxic"), clean=F.sum("clean"))
    )
    return stem_counts.unionByName(token_counts.withColumnRenamed("token", "term"))


def _attribute_term_counts(
    toxic_examples: DataFrame, candidates: pa.Table
) -> DataFrame:
    """Recount candidate terms, splitting ``ATTRIBUTION_PER_TEXT`` per example by their ``odds``.

    A rare word can look toxic after co-occurring with insults a few times, by chance or through
    duplicate texts. It receives little attribution (``blame``) in those texts, while the insults
    in a typical example count in full. Only a token's top-scoring term is credited, so a short
    stem gains nothing from being the prefix of an insult. Also returns the number of ``tokens``
    and ``examples`` attributed to each ``term``.
    """
    terms = candidates["term"].combine_chunks()
    term_odds = candidates["odds"].to_numpy()

    def compute_attributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, vocab, row_ids, token_ids in _iter_token_occurrences(batches):
            term_ids, odds = (
                values[token_ids]
                for values in _find_strongest_terms(vocab, terms, term_odds)
            )
            row_ids, term_ids, odds = (
                values[odds > 0] for values in (row_ids, term_ids, odds)
            )
            weights = np.minimum(
                1, ATTRIBUTION_PER_TEXT * odds / np.bincount(row_ids, odds)[row_ids]
            )
            pairs = np.unique_all(row_ids * len(terms) + term_ids)
            attribution = weights[pairs.indices] * np.minimum(
                pairs.counts, FORMS_PER_TEXT
            )
            # Use fixed-point integers so the sum does not depend on aggregation order.
            fixed_point = np.rint(1e6 * attribution).astype(np.int64)
            matched_terms = terms.take(term_ids[pairs.indices]).cast(pa.binary())
            yield pa.record_batch(
                {"term": matched_terms, "blame": fixed_point, "tokens": pairs.counts}
            )

    attributions = toxic_examples.mapInArrow(
        compute_attributions, "term binary, blame long, tokens long"
    )
    agg_exprs = alias_columns(
        blame=F.sum("blame") / 1e6, tokens=F.sum("tokens"), examples=count("*")
    )
    return attributions.groupBy("term").agg(*agg_exprs)


def _fit_lexicons(
    examples: DataFrame, prior: float, min_z: float, max_terms: int
) -> dict[int | None, Lexicon]:
    """Fit the full lexicon (key ``None``) and a leave-one-out lexicon for each label."""
    token_counts = materialize(_token_counts(examples))
    totals = token_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    total_toxic, total_clean = ((total or 0) + 1 for total in totals)
    toxic_share = total_toxic / (total_toxic + total_clean)

    def deviance(toxic: Column, clean: Column) -> Column:
        classes = [(toxic, toxic_share), (clean, 1 - toxic_share)]
        terms = [
            when(n > 0, n * F.log(try_divide(n, (toxic + clean) * p)))
            for n, p in classes
        ]
        return 2 * sum(map(zeroifnull, terms))

    def smoothed_odds(toxic: Column, clean: Column) -> Column:
        # Split the prior by class proportion so that it shrinks the odds towards 1.
        return (toxic / toxic_share + prior) / (clean / (1 - toxic_share) + prior)

    def significant_log_odds(toxic: Column, clean: Column) -> Column:
        log_odds = F.log(smoothed_odds(toxic, clean))
        return when((log_odds > 0) & (deviance(toxic, clean) >= min_z**2), log_odds)

    toxic = col("toxic")
    clean = col("clean")
    attribution = col("blame")
    clean_minus_one = greatest(clean - 1, lit(0))
    significant_terms = _term_counts(token_counts).filter(
        significant_log_odds(toxic, clean_minus_one).isNotNull()
    )
    candidates = materialize(
        significant_terms.orderBy(-deviance(toxic, clean), "term").limit(max_terms)
    )
    initial_odds = candidates.select(
        "term", smoothed_odds(toxic, clean).alias("odds")
    ).toArrow()
    if initial_odds.num_rows == max_terms:
        log.warning(
            "the lexicon is full at %d terms; any less clear ones are pooled", max_terms
        )
    attributed_counts = _attribute_term_counts(
        examples.filter("label = 1"), initial_odds
    )
    variants = {
        "all": significant_log_odds(attribution, clean),
        "less_toxic": significant_log_odds(
            attribution * (1 - 1 / col("examples")), clean
        ),
        "less_clean": significant_log_odds(attribution, clean_minus_one),
    }
    term_stats = (
        candidates.join(attributed_counts, "term").withColumns(variants).toArrow()
    )

    selected_terms = term_stats.filter(term_stats["all"].is_valid())
    pooled_toxic = 1 - selected_terms["tokens"].to_numpy().sum() / total_toxic
    pooled_clean = max(
        1 - selected_terms["clean"].to_numpy().sum() / total_clean, pooled_toxic
    )
    background = min(float(np.log(pooled_toxic / pooled_clean)), -MIN_PENALTY)

    def build_lexicon(variant: str) -> Lexicon:
        rows = term_stats.filter(term_stats[variant].is_valid())
        terms = pa.array(rows["term"].to_pylist(), pa.large_binary())
        return Lexicon(terms, rows[variant].to_numpy(), background)

    return {
        None: build_lexicon("all"),
        1: build_lexicon("less_toxic"),
        0: build_lexicon("less_clean"),
    }


def _fit_tail(clean_scans: DataFrame, significance: float) -> CleanScoreTail:
    """Fit an exponential distribution to the excess of clean segment scores over their minimum."""
    scores = col("scan.segments.log_odds")
    agg_exprs = [
        F.sum("scan.n_tokens"),
        F.sum(size(scores)),
        F.sum(aggregate(scores, lit(0.0), lambda acc, score: acc + score)),
        F.min(array_min(scores)),
    ]
    n_tokens, n_segments, total_score, min_score = (
        value or 0 for value in clean_scans.agg(*agg_exprs).first()
    )
    decay = (n_segments + PRIOR_SEGMENTS) / (
        total_score - n_segments * min_score + PRIOR_SEGMENTS
    )
    return CleanScoreTail(
        (n_segments + 1) / (n_tokens + 1), round(decay, 6), min_score, significance
    )


def _fit_calibration_curve(evidence: DataFrame) -> CalibrationCurve:
    """Fit the calibration curve using damped Newton steps with weak L2 regularisation."""
    # Evidence is log-scaled, so this histogram has at most a few thousand rows to collect.
    histogram = evidence.groupBy(F.round("evidence", 2).alias("x"), "label").count()
    x, label, weight = np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    # Toxic texts with zero evidence set the lower asymptote. Exclude them from the fit so they
    # do not flatten the curve.
    is_unexplained = (x == 0) & (label == 1)
    unexplained_rate = float(weight[is_unexplained].sum() / (weight[x == 0].sum() + 1))
    weight[is_unexplained] = 0
    design = np.column_stack([x, np.ones_like(x)])
    penalty = 0.01
    coefs = np.array(PRIOR_CURVE)
    for _ in range(1000):
        probs = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
        gradient = design.T @ (weight * (probs - label)) + penalty * (
            coefs - PRIOR_CURVE
        )
        hessian = (
            design.T * (weight * probs * (1 - probs))
        ) @ design + penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, abs(step).max())
        if abs(step).max() < 1e-8:
            return CalibrationCurve(
                max(float(coefs[0]), 0.0), float(coefs[1]), unexplained_rate
            )
    raise ArithmeticError("the calibration curve did not converge")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float = 2.0,
    min_z: float = 3.0,
    significance: float = 0.05,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Fit the model on all documents with a 0 or 1 ``label`` in ``labels``, joined on ``doc_id``.

    ``prior`` is the Dirichlet pseudocount per term. A term gets its own log-odds if its
    association with toxic text has a z-score of at least ``min_z``. Every task holds a copy of the
    model, so the lexicon is capped at the ``max_terms`` most significant terms; any others are
    pooled, with a warning. ``significance`` is the maximum p-value of a passage. Calibration scans
    each example with leave-one-out counts, so it behaves like unseen text.

    Null ids and labels are ignored, null texts are treated as empty, and documents are not
    deduplicated. With no training examples, the model scores every text 0.05.
    """
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            get_labelled_texts(docs, resolve_labels(labels)).select("text", "label")
        )
        lexicons = _fit_lexicons(examples, prior, min_z, max_terms)
        clean_scans, toxic_scans = (
            examples.filter(col("label") == label).withColumn(
                "scan", _scan_text(lexicons[label])
            )
            for label in (0, 1)
        )
        scans = materialize(clean_scans.union(toxic_scans).drop("text"))
        tail = _fit_tail(scans.filter("label = 0"), significance)
        evidence = scans.select("label", tail.evidence(col("scan")).alias("evidence"))
        return ToxicityModel(lexicons[None], tail, _fit_calibration_curve(evidence))
