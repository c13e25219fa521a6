"""Dashboard CSV exports: UTF-8 with a header row, doubled quotes and microsecond timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillbook.schema import CSV_HEADERS, with_csv_headers
from tillbook.sources import files

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
# Spark's default timestamp parser reads this format, and is much faster than a pattern-based one.
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# With a non-empty null marker, Spark reads an unquoted empty field as null and a quoted one as an
# empty string. This marker is a Unicode noncharacter, so it should not appear in the data.
_NULL_MARKER = "\uffff"


def write_export(
    df: DataFrame, output_dir: str, name: str, single_file: bool = False
) -> None:
    """Overwrite the export ``name`` under ``output_dir`` with a directory of CSV part files.

    The success marker is written last, so a partial export is rejected by :func:`read_export` and
    overwritten by the next run. Use ``single_file`` for small exports only.
    """
    path = f"{output_dir}/{name}"
    export_df = with_csv_headers(df)
    writer = (export_df.repartition(1) if single_file else export_df).write.mode(
        "overwrite"
    )
    writer.options(**_CSV_OPTIONS, timestampNTZFormat=_TIME_FORMAT).csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    files.mark_complete(df.sparkSession, path)


def read_export(
    spark: SparkSession, output_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read an export using ``schema``, failing on a header mismatch or a malformed record."""
    path = f"{output_dir}/{name}"
    if not files.is_complete(spark, path):
        raise FileNotFoundError(f"no complete export at {path}")
    csv_schema = StructType(
        [StructField(CSV_HEADERS.get(f.name, f.name), f.dataType) for f in schema]
    )
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        csv_schema,
        multiLine=True,
        nullValue=_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return df.toDF(*schema.names)
