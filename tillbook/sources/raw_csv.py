"""Reader for the shop system's CSV export: ISO-8859-1 with a header, cast by column name."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    left,
    length,
    lit,
    nullif,
    when,
)

from tillbook.functions.spelling import VALUE_PARSERS, is_present, parse_field
from tillbook.schema import (
    CSV_HEADERS,
    LINE_COLUMNS,
    REQUIRED_COLUMNS,
    SchemaError,
    quoted,
    require_columns,
)
from tillbook.sources import files
from tillbook.sources.records import ENCODING

# Added column with a comma-separated list of the fields that failed to parse, or null if none did.
UNREADABLE_FIELDS = "_unreadable_fields"
HEADER_BATCH_SIZE = 32

_CSV_OPTIONS = dict(header=True, encoding=ENCODING, escape='"', enforceSchema=False)


def read_raw_csv(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    date_format: str | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, as typed, uncleaned lines.

    Preserves column order, passes unknown columns through as strings and adds
    ``UNREADABLE_FIELDS``. Quoted line breaks require ``multi_line``, which reads each file in a
    single task. Disable it to parallelize the read of a large file with no quoted line breaks.
    Dates are parsed with ``date_format`` if provided.
    """
    raw_df = (
        _read_multi_line(spark, path)
        if multi_line
        else spark.read.csv(path, **_CSV_OPTIONS)
    )
    require_columns(raw_df, tuple(CSV_HEADERS[column] for column in REQUIRED_COLUMNS))
    header_to_column = {CSV_HEADERS[column]: column for column in LINE_COLUMNS}
    renamed = raw_df.toDF(
        *[header_to_column.get(header, header) for header in raw_df.columns]
    )
    return cast_fields(renamed, date_format)


def _read_multi_line(spark: SparkSession, path: str) -> DataFrame:
    """Read multiline CSV files with LF or CRLF line endings into string columns."""
    paths = sorted(map(unquote, spark.read.text(path).inputFiles()))
    with ThreadPoolExecutor(HEADER_BATCH_SIZE) as pool:
        headers = list(
            pool.map(lambda file_path: files.read_first_line(spark, file_path), paths)
        )
    crlf_paths = [
        file_path for file_path, header in zip(paths, headers) if header.endswith(b"\r")
    ]
    if not crlf_paths:
        return spark.read.csv(path, multiLine=True, **_CSV_OPTIONS)

    dfs = [_read_crlf(spark, crlf_paths)]
    if lf_paths := sorted(set(paths) - set(crlf_paths)):
        dfs.append(spark.read.csv(lf_paths, multiLine=True, **_CSV_OPTIONS))
    if dfs[0].columns != dfs[-1].columns:
        raise SchemaError(f"the headers differ: {dfs[0].columns} and {dfs[-1].columns}")
    return reduce(DataFrame.union, dfs)


def _read_crlf(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files with CRLF line endings, preserving CRLFs inside quoted fields.

    Spark normalizes quoted CRLFs to LFs when it detects CRLF line endings. To avoid that, split
    records on LF and strip the trailing CR from the last field.
    """
    df = spark.read.csv(paths, multiLine=True, lineSep="\n", **_CSV_OPTIONS)
    first_col = df.columns[0]
    last_col = df.columns[-1]
    is_blank = col(quoted(first_col)).eqNullSafe("\r") & isnull(quoted(last_col))
    fields = [col(quoted(name)) for name in df.columns]
    trimmed = [_strip_trailing_cr(*fields[index:]) for index in range(len(fields))]
    return (
        df.filter(~is_blank)
        .select(*trimmed)
        .toDF(*df.columns[:-1], last_col.removesuffix("\r"))
    )


def _strip_trailing_cr(field: Column, *later_fields: Column) -> Column:
    """Strip the trailing CR if ``field`` ends the record. Any field can end a short record."""
    ends_record = field.endswith("\r") & coalesce(*later_fields, lit(None)).isNull()
    stripped = nullif(left(field, length(field) - 1), lit(""))
    return when(ends_record, stripped).otherwise(field)


def cast_fields(records: DataFrame, date_format: str | None = None) -> DataFrame:
    """Cast the invoice line columns in ``records`` from CSV strings to their target types.

    Missing and unparseable values both become null. The added ``UNREADABLE_FIELDS`` column
    distinguishes the two.
    """
    flagged = records.withColumns(
        {f"_has_{name}": is_present(name) for name in VALUE_PARSERS}
    )
    typed = flagged.withColumns(
        {
            name: parse_field(name, date_format)
            for name in LINE_COLUMNS
            if name in records.columns
        }
    )
    failures = [
        when(expr(f"_has_{name} AND {name} IS NULL"), name) for name in VALUE_PARSERS
    ]
    unreadable_fields = nullif(concat_ws(",", *failures), lit(""))
    flag_columns = [f"_has_{name}" for name in VALUE_PARSERS]
    return typed.withColumn(UNREADABLE_FIELDS, unreadable_fields).drop(*flag_columns)
