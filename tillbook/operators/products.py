"""Sales, trends and names by product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    quarter,
    sqrt,
    try_multiply,
    when,
    year,
)

from tillbook.functions.columns import alias_columns, explode_records
from tillbook.functions.dates import to_month_index
from tillbook.functions.measures import (
    growth_pct,
    max_by_weight,
    percent,
    safe_divide,
    total,
)
from tillbook.functions.text import tidy
from tillbook.operators.cleaning import drop_nulls
from tillbook.operators.joins import collect_literal
from tillbook.operators.ranking import with_running_totals, top_k
from tillbook.operators.sales import aggregate_monthly_sales
from tillbook.sources.scratch import materialize

# Cumulative sales percentage thresholds for classes A and B.
CLASS_A_PCT, CLASS_B_PCT = 80, 95
# Maximum coefficient of variation of monthly units for classes X and Y.
CLASS_X_VARIATION, CLASS_Y_VARIATION = 0.5, 1.0


def top_products(
    lines: DataFrame, k: int = 10, ranked_by: Sequence[str] = ("sales", "units")
) -> DataFrame:
    """Return the top ``k`` products for each measure in ``ranked_by``, using a single scan."""
    products = (
        drop_nulls(lines, "stock_code")
        .groupBy("stock_code")
        .agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("units"))
        .select(
            "*",
            explode_records(
                {"ranked_by": lit(name), "amount": name} for name in ranked_by
            ),
        )
    )
    top_products = top_k(products, k, [desc("amount"), "stock_code"], ["ranked_by"])
    return top_products.select("ranked_by", "rank", "stock_code", "sales", "units")


def year_end_uplift(lines: DataFrame) -> DataFrame:
    """Compare each product's Q4 sales and average price with the rest of the same year."""
    is_q4 = col("late")
    period_cols = alias_columns(
        year=year("invoice_date"), late=quarter("invoice_date") == 4
    )
    yearly_totals = (
        drop_nulls(lines, "stock_code", "invoice_date")
        .groupBy("stock_code", *period_cols)
        .agg(
            *alias_columns(
                sales=F.sum("sales"), units=F.sum(col("quantity").cast("decimal(19,0)"))
            )
        )
        .groupBy("stock_code", "year")
        .agg(
            total("sales", where=is_q4).alias("q4_sales"),
            total("sales", where=~is_q4).alias("earlier_sales"),
            total("units", where=is_q4).alias("q4_units"),
            total("units", where=~is_q4).alias("earlier_units"),
        )
        .filter("q4_units > 0")
    )
    # Cross-multiply so that equal prices give exactly 0. Fall back to doubles beyond 38 digits.
    exact_change = growth_pct(
        try_multiply("q4_sales", "earlier_units"),
        try_multiply("earlier_sales", "q4_units"),
    )
    approx_change = growth_pct(
        safe_divide("q4_sales", "q4_units"),
        safe_divide("earlier_sales", "earlier_units"),
    )
    return yearly_totals.select(
        "stock_code",
        "year",
        "q4_sales",
        "earlier_sales",
        (safe_divide("q4_sales", "earlier_sales") * 3).alias("uplift"),
        coalesce(exact_change, approx_change).alias("price_change_pct"),
    )


def compute_sales_trend(lines: DataFrame) -> DataFrame:
    """Compute the least-squares slope of each product's monthly sales since its first month.

    Months without sales add nothing to the sums, so they are counted without gap filling.
    """
    month_index = to_month_index("month")
    product_stats = materialize(
        aggregate_monthly_sales(drop_nulls(lines, "stock_code"), "stock_code")
        .groupBy("stock_code")
        .agg(
            F.min(month_index).alias("first"),
            F.max(month_index).alias("last"),
            F.sum(month_index * col("sales")).alias("moment"),
            F.sum("sales").alias("sales"),
        )
    )
    first_month = col("first")
    last_month = collect_literal(product_stats, F.max("last"))
    num_months = last_month - first_month + 1
    twice_sxy = 2 * col("moment") - (first_month + last_month) * col("sales")
    twice_sxx = (F.pow(num_months, 3) - num_months) / 6
    return product_stats.select(
        "stock_code",
        num_months.alias("months"),
        safe_divide("sales", num_months).alias("mean_sales"),
        safe_divide(twice_sxy, twice_sxx).alias("slope"),
    )


def classify_abc_xyz(lines: DataFrame) -> DataFrame:
    """Classify products by sales contribution (A, B or C) and demand variability (X, Y or Z).

    ``variation`` is the coefficient of variation of monthly units, from the product's first month
    to the dataset's last. A product that crosses a sales threshold stays in the higher class.
    """
    month_index = to_month_index("invoice_date").alias("number")
    units = col("units")
    product_stats = materialize(
        drop_nulls(lines, "stock_code", "invoice_date")
        .groupBy("stock_code", month_index)
        .agg(F.sum("sales").alias("sales"), expr("sum(double(quantity)) AS units"))
        .groupBy("stock_code")
        .agg(
            *alias_columns(
                first=F.min("number"), last=F.max("number"), sales=F.sum("sales")
            ),
            (F.sum(units * units) / F.sum(units) ** 2).alias("concentration"),
        )
    )
    num_months = collect_literal(product_stats, F.max("last")) - col("first") + 1
    # Round so that floating-point error cannot misclassify a product exactly on a threshold.
    variation = sqrt(F.round(num_months * col("concentration") - 1, 12))
    scaled_preceding_sales = "100 * (so_far - sales)"
    return (
        with_running_totals(
            product_stats, [desc("sales"), "stock_code"], {"so_far": "sales"}
        )
        .withColumns(
            {
                "cumulative_pct": percent("so_far", "so_far_total"),
                "variation": variation,
            }
        )
        .selectExpr(
            "stock_code",
            "sales",
            "cumulative_pct",
            f"""CASE WHEN {scaled_preceding_sales} < {CLASS_A_PCT} * so_far_total THEN 'A'
                     WHEN {scaled_preceding_sales} < {CLASS_B_PCT} * so_far_total THEN 'B'
                     ELSE 'C' END AS value_class""",
            "variation",
            f"""CASE WHEN variation <= {CLASS_X_VARIATION} THEN 'X'
                     WHEN variation <= {CLASS_Y_VARIATION} THEN 'Y'
                     ELSE 'Z' END AS demand_class""",
        )
    )


def build_name_catalog(raw_lines: DataFrame) -> DataFrame:
    """Map each normalized product code to a display name: its most frequent normalized description."""
    name_counts = (
        drop_nulls(raw_lines, "stock_code").groupBy("stock_code", "description").count()
    )
    normalized = name_counts.select(
        tidy("stock_code").alias("product_code"),
        tidy("description").alias("name"),
        "count",
    )
    # Exclude null product codes with a conditional sum. A plain filter would be pushed below the
    # Python UDF, normalizing every code a second time.
    line_count = F.sum(when(isnotnull("product_code"), col("count")))
    names = drop_nulls(
        normalized.groupBy("product_code", "name").agg(line_count.alias("lines")),
        "lines",
    )
    return names.groupBy("product_code").agg(
        max_by_weight("name", "lines").alias("product_name"),
        count("name").alias("names"),
        F.sum("lines").alias("lines"),
    )
