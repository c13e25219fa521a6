"""Basic job: compute lifetime values, churn flags and segments from a typed invoice line dump."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillbook import rules
from tillbook.functions.measures import total
from tillbook.operators import rfm
from tillbook.operators.cleaning import clean_lines
from tillbook.sources.exports import write_export
from tillbook.sources.frame_dump import read_frame_dump
from tillbook.sources.scratch import materialize

CUSTOMER_EXPORT = "basic_customers"
LINE_EXPORT = "basic_lines"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BasicRun:
    """Both export DataFrames, with the line counts before and after cleaning."""

    customers: DataFrame
    lines: DataFrame
    raw_lines: int
    clean_lines: int


def run_basic(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    preset: rules.Preset = rules.BASIC,
    export_lines: bool = True,
) -> BasicRun:
    """Validate and clean a six-column Parquet dump, label its customers, and write the exports.

    By default, prices are not validated and dates are not shifted. The export names differ from the
    scored job's, so both can share an output directory. Rerunning overwrites the exports.
    """
    raw_df = read_frame_dump(spark, input_path)
    lines_df = clean_lines(raw_df, preset)
    totals_df = materialize(
        rfm.aggregate_customer_totals(lines_df, extras=[count("*").alias("lines")])
    )
    line_counts = raw_df.count(), totals_df.agg(total("lines")).first()[0]
    log.info("read %d lines and kept %d", *line_counts)

    customers_df = rfm.with_basic_labels(totals_df, preset)
    write_export(customers_df, output_dir, CUSTOMER_EXPORT)
    labelled_df = rfm.label_lines(lines_df, customers_df, rfm.BASIC_LABELS)
    if export_lines:
        write_export(labelled_df, output_dir, LINE_EXPORT)
    return BasicRun(customers_df, labelled_df, *line_counts)
