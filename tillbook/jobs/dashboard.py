"""KPI cards and data extracts for the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    struct,
)

from tillbook.functions.columns import alias_columns
from tillbook.functions.measures import total
from tillbook.jobs import scored
from tillbook.operators import rfm, sales, segments
from tillbook.operators.cube import build_filter_cube
from tillbook.schema import DataQualityError
from tillbook.sources.exports import read_export, write_export
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import write_table

CUBE_TABLE = "filter_cube"
AUDIENCE_EXPORT = "win_back_audience"
SAMPLE_CUSTOMER_EXPORT = "sample_customers"
SAMPLE_LINE_EXPORT = "sample_lines"


def _export_and_read_back(
    spark: SparkSession, input_path: str, output_dir: str, **options
) -> tuple[DataFrame, DataFrame]:
    """Run the scored job and read its customers and lines back, as the dashboard would see them."""
    result = scored.run_scored(spark, input_path, output_dir, **options)
    return (
        read_export(spark, output_dir, scored.CUSTOMER_EXPORT, result.customers.schema),
        result.lines,
    )


def run_date_check(
    spark: SparkSession, input_path: str, output_dir: str, **options
) -> DataFrame:
    """Run the scored job and return each exported customer's status and purchase date summary.

    Lines whose dates fail to parse due to a wrong ``date_format`` are counted in ``undated_lines``.
    """
    customers_df, lines_df = _export_and_read_back(
        spark, input_path, output_dir, **options
    )
    date_aggs = alias_columns(
        dated_lines=count("invoice_date"),
        undated_lines=count_if(isnull("invoice_date")),
        first_purchase=F.min("invoice_date"),
        last_purchase=F.max("invoice_date"),
    )
    statuses_df = customers_df.select("customer_id", "recency", "status")
    return (
        lines_df.groupBy("customer_id").agg(*date_aggs).join(statuses_df, "customer_id")
    )


def run_cards(
    spark: SparkSession, input_path: str, output_dir: str, **options
) -> DataFrame:
    """Run the scored job, reconcile its exports, and compute the KPI cards from them."""
    customers_df, lines_df = _export_and_read_back(
        spark, input_path, output_dir, **options
    )
    # The checks and cards need only order totals; materialize them to parse the line export once.
    orders_df = materialize(
        sales.aggregate_sales(lines_df, "customer_id", "invoice_no", "invoice_date")
    )
    reconcile(orders_df, customers_df)
    return kpi_cards(orders_df, customers_df)


def reconcile(lines_df: DataFrame, customers_df: DataFrame) -> None:
    """Raise unless every line has exactly one customer, whose spend is the sum of their lines."""
    line_totals_df = sales.aggregate_sales(lines_df, "customer_id").withColumn(
        "listings", lit(0)
    )
    negated_spend_df = customers_df.selectExpr(
        "customer_id", "-monetary AS sales", "1 AS listings"
    )
    unmatched_count, spend_mismatch_count = (
        line_totals_df.unionByName(negated_spend_df)
        .groupBy("customer_id")
        .agg(F.sum("listings").alias("listings"), total("sales").alias("balance"))
        .agg(count_if(expr("listings != 1")), count_if(expr("balance != 0")))
        .first()
    )
    if unmatched_count:
        raise DataQualityError(
            f"{unmatched_count} customers are not exported exactly once"
        )
    if spend_mismatch_count:
        raise DataQualityError(
            f"the spend of {spend_mismatch_count} customers differs from their lines"
        )


def kpi_cards(lines_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return one row with sales, orders, order value, churn rate and the latest month's growth."""
    trend_struct = struct(col("month").alias("latest_month"), "growth_pct", "direction")
    trend_df = sales.with_monthly_growth(sales.aggregate_monthly_sales(lines_df)).agg(
        max_by(trend_struct, "month")
    )
    churn_df = segments.compute_churn_rate(customers_df).select("churn_rate")
    return (
        sales.compute_sales_kpis(lines_df)
        .withColumnsRenamed({"sales": "total_sales", "orders": "total_orders"})
        .withColumns({"churn_rate": churn_df.scalar(), "trend": trend_df.scalar()})
        .select("*", "trend.*")
        .drop("trend")
    )


def export_filter_cube(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite and return the cube of precomputed filter combinations."""
    return write_table(build_filter_cube(lines_df), output_dir, CUBE_TABLE)


def export_win_back_audience(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite and return the campaign list of churned high-value customers."""
    audience_df = materialize(segments.build_win_back_audience(lines_df))
    write_export(audience_df, output_dir, AUDIENCE_EXPORT)
    return audience_df


def export_sample(
    lines_df: DataFrame, output_dir: str, sampling_interval: int = 10, seed: int = 42
) -> DataFrame:
    """Export a stratified sample of customers with all their lines, and return the customers."""
    sample_df = materialize(
        segments.sample_customers(
            rfm.build_labelled_customers(lines_df), sampling_interval, seed
        )
    )
    write_export(sample_df, output_dir, SAMPLE_CUSTOMER_EXPORT)
    write_export(
        segments.filter_lines_by_customers(lines_df, sample_df),
        output_dir,
        SAMPLE_LINE_EXPORT,
    )
    return sample_df
