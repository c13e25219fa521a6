"""Consolidate invoice lines from all source systems into one typed table.

The table is partitioned by source and each load overwrites its whole partition, so loads are
idempotent and can run in any order. No cleaning or date shifting is applied.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnan,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillbook.functions.columns import alias_columns, empty_df
from tillbook.functions.dates import to_month_start
from tillbook.functions.measures import line_sales, total
from tillbook.functions.spelling import VALUE_PARSERS
from tillbook.operators.cleaning import is_clean
from tillbook.schema import (
    INVOICE_LINES_SCHEMA,
    LINE_COLUMNS,
    LINE_FIELDS_DDL,
    DataQualityError,
)
from tillbook.sources import files
from tillbook.sources.frame_dump import cast_frame_dump
from tillbook.sources.raw_csv import UNREADABLE_FIELDS, cast_fields
from tillbook.sources.tables import write_table

LINE_TABLE = "all_lines"
# Marker written to a source's partition once its row count has been validated.
_CHECKED = "_checked"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The number of lines written by a load, and its cast failure counts per column."""

    source: str
    lines: int
    unconverted: dict[str, int]


class ConsolidatedLines:
    """Loader and reader for the ``all_lines`` table in an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.path = f"{output_dir}/{LINE_TABLE}"

    def load_history(self, source: str, lines_df: DataFrame) -> LoadReport:
        """Load invoice lines that are already typed."""
        return self._replace(source, lines_df, lines_df.count())

    def load_csv_fields(self, source: str, records_df: DataFrame) -> LoadReport:
        """Load raw CSV records. Missing and malformed fields become null."""
        return self._replace(source, cast_fields(records_df), records_df.count())

    def load_dump(self, source: str, dump_df: DataFrame) -> LoadReport:
        """Load a six-column dump. NaN, fractional IDs and out-of-range values become null."""
        float_columns = ("unit_price", "customer_id")
        presence_flags = {
            f"_has_{name}": isnotnull(name) & ~isnan(name) for name in float_columns
        }
        failed_fields = [
            when(col(f"_has_{name}") & isnull(name), name) for name in float_columns
        ]
        typed_df = cast_frame_dump(dump_df.withColumns(presence_flags))
        flagged_df = typed_df.withColumn(
            UNREADABLE_FIELDS, concat_ws(",", *failed_fields)
        )
        return self._replace(source, flagged_df, dump_df.count())

    def load_feed(self, source: str, messages_df: DataFrame) -> LoadReport:
        """Load one line per feed message, deduplicating redeliveries."""
        lines_df = messages_df.select("message_id", *LINE_COLUMNS).distinct()
        return self._replace(
            source, lines_df, messages_df.select("message_id").distinct().count()
        )

    def _replace(
        self, source: str, lines_df: DataFrame, expected_count: int
    ) -> LoadReport:
        column_types = {field.name: field.dataType for field in INVOICE_LINES_SCHEMA}
        columns = [
            (col(name) if name in lines_df.columns else lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in (
                column_types | {UNREADABLE_FIELDS: "string"}
            ).items()
        ]
        written_df = write_table(
            lines_df.select(*columns), self.path, f"source={source}"
        )
        failure_aggs = [
            count_if(col(UNREADABLE_FIELDS).contains(name)) for name in VALUE_PARSERS
        ]
        row_count, *failure_counts = written_df.agg(count("*"), *failure_aggs).first()
        if row_count != expected_count:
            raise DataQualityError(
                f"{source} has {expected_count} lines, but {row_count} were stored"
            )
        files.mark_complete(self.spark, f"{self.path}/source={source}/{_CHECKED}")
        report = LoadReport(
            source,
            row_count,
            {name: n for name, n in zip(VALUE_PARSERS, failure_counts) if n},
        )
        log.info("%s", report)
        return report

    def lines(self) -> DataFrame:
        """Read the lines from all completed, validated loads, including the ``source`` column."""
        sources = files.list_partition_values(self.spark, self.path, "source")
        partition_paths = [f"{self.path}/source={source}" for source in sources]
        validated_paths = [
            path
            for path in partition_paths
            if files.is_complete(self.spark, f"{path}/{_CHECKED}")
        ]
        schema = f"{LINE_FIELDS_DDL}, source string"
        if not validated_paths:
            return empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*validated_paths)
        )

    def control_totals(self) -> DataFrame:
        """Compute the total line count and clean-line metrics per source and month."""
        distinct_columns = {
            "orders": "invoice_no",
            "customers": "customer_id",
            "products": "stock_code",
        }
        metrics = alias_columns(
            lines=count("*"),
            clean_lines=count_if(is_clean()),
            **{
                name: count_distinct(when(is_clean(), col(c)))
                for name, c in distinct_columns.items()
            },
            sales=total(line_sales(), where=is_clean()),
        )
        return (
            self.lines()
            .groupBy("source", to_month_start("invoice_date").alias("month"))
            .agg(*metrics)
        )
