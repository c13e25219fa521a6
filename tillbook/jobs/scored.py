"""Main scoring job: build the two dashboard exports from the raw CSV export."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, struct, when

from tillbook import rules
from tillbook.functions.columns import alias_columns
from tillbook.functions.measures import total
from tillbook.functions.spelling import VALUE_PARSERS
from tillbook.operators import cleaning, rfm
from tillbook.schema import DataQualityError, quoted
from tillbook.sources.exports import read_export, write_export
from tillbook.sources.raw_csv import UNREADABLE_FIELDS, read_raw_csv
from tillbook.sources.scratch import materialize

CUSTOMER_EXPORT = "scored_customers"
LINE_EXPORT = "scored_lines"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoredReport:
    """Row counts and data quality issues for a scoring run."""

    raw_lines: int
    clean_lines: int
    unreadable_values: dict[str, int]
    coinciding_edges: list[str]


@dataclass(frozen=True)
class ScoredRun:
    """The DataFrames for both exports and the run report."""

    customers: DataFrame
    lines: DataFrame
    report: ScoredReport


def run_scored(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    preset: rules.Preset = rules.SCORED,
    strict: bool = False,
    export_lines: bool = True,
    multi_line: bool = True,
    date_format: str | None = None,
) -> ScoredRun:
    """Clean the input, shift invoice dates, score and label customers, and write the exports.

    Unparseable values are treated as null, and duplicate bin edges leave a score unused. Both are
    reported; with ``strict``, :class:`DataQualityError` is raised before any export is written.
    The CSV is parsed once. Reruns overwrite existing exports, including incomplete ones.
    ``date_format`` is a Spark datetime pattern for inputs with a non-default date format.
    """
    raw_df = read_raw_csv(spark, input_path, multi_line, date_format)
    if export_lines:
        raw_df = materialize(_mask_dropped_lines(raw_df, preset))
    audit_df = materialize(_aggregate_with_audit_counts(raw_df, preset))
    raw_count, clean_count, *error_counts = audit_df.agg(
        total("lines"),
        total("lines", where=isnotnull("customer_id")),
        *[total(f"unreadable.{column}") for column in VALUE_PARSERS],
    ).first()
    log.info("read %d lines and kept %d", raw_count, clean_count)
    parse_errors = {
        column: count for column, count in zip(VALUE_PARSERS, error_counts) if count
    }
    _warn_or_raise("unreadable values", parse_errors, strict)

    totals_df = cleaning.drop_nulls(audit_df, "customer_id").drop("lines", "unreadable")
    scorer = rfm.RfmScorer(rfm.with_recency(totals_df), percentile=preset.percentile)
    duplicate_edges = scorer.coinciding_edges()
    _warn_or_raise("coinciding score edges", duplicate_edges, strict)

    customers_df = rfm.with_status(scorer.scores(), preset.churn_days).select(
        *rfm.SCORED_COLUMNS
    )
    write_export(customers_df, output_dir, CUSTOMER_EXPORT)
    clean_df = cleaning.clean_lines(raw_df.drop(UNREADABLE_FIELDS), preset)
    labelled_df = rfm.label_lines(clean_df, customers_df)
    if export_lines:
        write_export(labelled_df, output_dir, LINE_EXPORT)
        labelled_df = read_export(spark, output_dir, LINE_EXPORT, labelled_df.schema)
    report = ScoredReport(raw_count, clean_count, parse_errors, duplicate_edges)
    return ScoredRun(customers_df, labelled_df, report)


def _mask_dropped_lines(raw_df: DataFrame, preset: rules.Preset) -> DataFrame:
    """Null out rows that fail cleaning, keeping only their parse errors for the run report."""
    data_columns = [name for name in raw_df.columns if name != UNREADABLE_FIELDS]
    is_valid = cleaning.is_clean(preset)
    return raw_df.withColumns(
        {name: when(is_valid, col(quoted(name))) for name in data_columns}
    )


def _aggregate_with_audit_counts(raw_df: DataFrame, preset: rules.Preset) -> DataFrame:
    """Aggregate customer totals with row (``lines``) and parse error (``unreadable``) counts.

    Rows that fail cleaning are grouped under a null customer ID, so a single pass feeds both
    scoring and the run report, and task retries cannot double-count rows.
    """
    customer_id = when(cleaning.is_clean(preset), col("customer_id"))
    shifted_df = cleaning.shift_invoice_date(
        raw_df.withColumn("customer_id", customer_id), preset.shift_months
    )
    error_counts = [
        count_if(col(UNREADABLE_FIELDS).contains(c)).alias(c) for c in VALUE_PARSERS
    ]
    return rfm.aggregate_customer_totals(
        cleaning.with_sales(shifted_df),
        extras=alias_columns(lines=F.count("*"), unreadable=struct(*error_counts)),
    )


def _warn_or_raise(issue: str, details: dict | list, strict: bool) -> None:
    if details and strict:
        raise DataQualityError(f"{issue}: {details}")
    if details:
        log.warning("%s: %s", issue, details)
