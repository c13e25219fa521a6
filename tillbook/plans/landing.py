"""Reports on the branches' CSV files, which are first restored to a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.ingest import ingest_landing, validate_landing
from tillbook.plans import sql
from tillbook.plans.common import as_report, resolve_output_dir
from tillbook.schema import CSV_HEADERS, LINE_COLUMNS
from tillbook.sources import intake, replay, tables
from tillbook.sources.landing import read_receipts
from tillbook.sources.scratch import new_scratch_path
from tillbook.streaming.landed_files import LandingUpsert

DELIVERIES = 3

_FIELDS = ", ".join(
    f"fields[list_position(names, '{CSV_HEADERS[column]}')] AS {column}"
    for column in LINE_COLUMNS
)
_VALUES = ("quantity", "invoice_date", "unit_price", "customer_id")
_GIVEN = " + ".join(f"({sql.csv_text(column)} IS NOT NULL)::INT" for column in _VALUES)
_READ = " + ".join(f"({column} IS NOT NULL)::INT" for column in _VALUES)
_WITH_RECORDS = rf"""
WITH texts AS (
    SELECT file_id, array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], '') AS text
    FROM csv_files),
cut AS (
    SELECT file_id, [
        [IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(r || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR r IN regexp_extract_all(text || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1) IF r != ''
    ] AS records
    FROM texts),
accepted AS (
    SELECT file_id, records[1] AS names, records[2:] AS records FROM cut
    WHERE list_has_all(
        cut.records[1], ['InvoiceNo', 'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID'])),
untyped AS (
    SELECT file_id, len(fields) != len(names) AS misfit, {_FIELDS}
    FROM (SELECT file_id, names, unnest(records) AS fields FROM accepted)),
typed AS (SELECT file_id, misfit, {_GIVEN} AS given, {sql.TYPED_FIELDS} FROM untyped),
checked AS (SELECT *, NOT misfit AND given = {_READ} AS is_good FROM typed)"""


def _prepare_landing_folder(
    spark: SparkSession, data_dir: str, packed: bool = False
) -> str:
    landing_dir = new_scratch_path(spark, "landing")
    intake.deliver_files(tables.csv_files(spark, data_dir), landing_dir, packed)
    return landing_dir


def csv_folder_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid records from all received files into one typed table and quarantine the rest."""
    return ingest_landing(
        spark,
        _prepare_landing_folder(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )


CSV_FOLDER_INGEST_SQL = f"""{_WITH_RECORDS}
SELECT file_id, {sql.LINE_COLUMNS} FROM checked WHERE is_good"""


def csv_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each received file's validation status with its malformed and valid record counts."""
    landing_dir = _prepare_landing_folder(spark, data_dir, packed=True)
    return validate_landing(spark, landing_dir, resolve_output_dir(spark, output_dir))


CSV_FILE_VALIDATION_SQL = f"""{_WITH_RECORDS}
SELECT file_id, file_name,
    CASE WHEN octet_length(any_value(content)) = 0 THEN 'empty'
        WHEN file_id IN (SELECT file_id FROM accepted) THEN 'accepted'
        ELSE 'missing_columns' END AS verdict,
    count(misfit) AS records, count(*) FILTER (misfit) AS wrong_width,
    count(*) FILTER (NOT misfit AND NOT is_good) AS unreadable, count(*) FILTER (is_good) AS good,
    row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) > 1
        AS superseded
FROM csv_files LEFT JOIN checked USING (file_id)
GROUP BY file_id, file_name, received_at"""


def csv_landing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the files in several batches, restarting the job for each, and return the loaded
    version, line count and sales for each file name."""
    landing_dir = new_scratch_path(spark, "landing")
    job = LandingUpsert(spark, new_scratch_path(spark, "job"), landing_dir)
    archived_files = tables.csv_files(spark, data_dir)
    batch_col = replay.period_index(archived_files, "received_at", DELIVERIES)
    for batch_index in range(DELIVERIES):
        intake.deliver_files(
            archived_files.filter(batch_col == batch_index), landing_dir
        )
        job.catch_up(read_receipts(spark, landing_dir, stream=True))
    return as_report(job.result())


CSV_LANDING_UPSERT_SQL = f"""{_WITH_RECORDS},
newest AS (
    SELECT file_name, file_id FROM csv_files SEMI JOIN accepted USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1)
SELECT file_name, file_id, count(*) FILTER (is_good) AS stored_lines,
    coalesce(sum({sql.SALES}) FILTER (is_good AND {sql.IS_CLEAN}), 0)::DOUBLE AS sales
FROM newest LEFT JOIN checked USING (file_id) GROUP BY ALL"""
