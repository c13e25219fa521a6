"""Profiling job: summarize raw invoice lines before choosing cleaning rules."""

import logging
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.profiling import profile_typed_table, profile_raw_lines
from tillbook.schema import FRAME_LINES_SCHEMA, LINE_COLUMNS
from tillbook.sources.frame_dump import read_frame_dump
from tillbook.sources.raw_csv import UNREADABLE_FIELDS, read_raw_csv

PREVIEW_ROWS = 5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Profile:
    """Input column names, preview rows and a profiling report for the full dataset."""

    columns: list[str]
    first_rows: list[dict]
    report: DataFrame


def _collect_preview_rows(df: DataFrame) -> list[dict]:
    preview_rows = [row.asDict() for row in df.head(PREVIEW_ROWS)]
    log.info("columns: %s", df.columns)
    log.info("first rows:\n%s", "\n".join(map(str, preview_rows)))
    return preview_rows


def run_profile(
    spark: SparkSession,
    input_path: str,
    *,
    multi_line: bool = True,
    date_format: str | None = None
) -> Profile:
    """Profile a CSV export: shape, nulls, statistics, outliers, returns and customer spend."""

    def read_csv(path: str) -> DataFrame:
        return read_raw_csv(spark, path, multi_line, date_format).drop(
            UNREADABLE_FIELDS
        )

    typed_df = read_csv(input_path)
    preview_rows = _collect_preview_rows(read_csv(unquote(min(typed_df.inputFiles()))))
    raw_df = typed_df.select(
        *[name for name in typed_df.columns if name in LINE_COLUMNS]
    )
    return Profile(typed_df.columns, preview_rows, profile_raw_lines(raw_df))


def run_dump_profile(spark: SparkSession, input_path: str) -> Profile:
    """Validate and profile the six required columns of a Parquet dump, ignoring any others."""
    typed_df = read_frame_dump(spark, input_path)
    return Profile(
        typed_df.columns,
        _collect_preview_rows(typed_df),
        profile_typed_table(typed_df.select(FRAME_LINES_SCHEMA.names)),
    )
