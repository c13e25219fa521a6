"""Reports that load the source data into warehouse tables and query the result."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.consolidate import ConsolidatedLines
from tillbook.jobs.star_schema import StarSchema
from tillbook.plans import sql
from tillbook.plans.common import as_report, resolve_output_dir
from tillbook.sources import tables


def line_source_consolidation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all four sources into one typed table and return control totals per source and month."""
    table = ConsolidatedLines(spark, resolve_output_dir(spark, output_dir))
    table.load_csv_fields("csv_lines", tables.csv_lines(spark, data_dir))
    table.load_dump("frame_lines", tables.frame_lines(spark, data_dir))
    table.load_history("invoice_lines", tables.invoice_lines(spark, data_dir))
    table.load_feed("line_feed", tables.line_feed(spark, data_dir))
    return as_report(table.control_totals())


LINE_SOURCE_CONSOLIDATION_SQL = f"""
WITH stored AS (
    SELECT 'csv_lines' AS source, * FROM ({sql.TYPED_CSV})
    UNION ALL BY NAME SELECT 'frame_lines' AS source, * REPLACE (invoice_no::VARCHAR AS invoice_no)
        FROM ({sql.TYPED_FRAME})
    UNION ALL BY NAME SELECT 'invoice_lines' AS source, * FROM invoice_lines
    UNION ALL BY NAME SELECT DISTINCT 'line_feed' AS source, * FROM line_feed),
judged AS (SELECT *, {sql.IS_CLEAN} AS clean FROM stored)
SELECT source, {sql.MONTH} AS month, count(*) AS lines, count(*) FILTER (clean) AS clean_lines,
    count(DISTINCT invoice_no) FILTER (clean) AS orders,
    count(DISTINCT customer_id) FILTER (clean) AS customers,
    count(DISTINCT stock_code) FILTER (clean) AS products,
    coalesce(sum({sql.SALES}) FILTER (clean), 0)::DOUBLE AS sales
FROM judged GROUP BY 1, 2"""


def dashboard_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the history and feed into the star schema and return sales facts with dimensions."""
    star_schema = StarSchema(spark, resolve_output_dir(spark, output_dir))
    star_schema.load_history(tables.invoice_lines(spark, data_dir))
    star_schema.load_feed(tables.line_feed(spark, data_dir), 0)
    return as_report(star_schema.sales())


def _surrogate_keys_sql(value: str) -> str:
    return f"""
    SELECT {value}, row_number() OVER (ORDER BY bool_and(from_feed), {value}) AS key
    FROM sold WHERE {value} IS NOT NULL GROUP BY 1"""


DASHBOARD_STAR_SCHEMA_SQL = f"""
WITH sold AS (
    SELECT *, message_id IS NOT NULL AS from_feed
    FROM (SELECT * FROM invoice_lines UNION ALL BY NAME SELECT DISTINCT * FROM line_feed)
    WHERE {sql.IS_CLEAN}),
products AS ({_surrogate_keys_sql("stock_code")}),
markets AS ({_surrogate_keys_sql("country")})
SELECT invoice_no, {sql.DAY} AS day, customer_id, stock_code, country,
    coalesce(products.key, 0) AS product_key, coalesce(markets.key, 0) AS market_key,
    sum(quantity)::BIGINT AS units, sum({sql.SALES})::DOUBLE AS sales
FROM sold LEFT JOIN products USING (stock_code) LEFT JOIN markets USING (country) GROUP BY ALL"""
