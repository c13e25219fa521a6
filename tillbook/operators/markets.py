"""Sales and customers by country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lag,
    lit,
    map_from_entries,
    month,
    pmod,
    rank,
    sequence,
    size,
    struct,
    try_element_at,
    weekday,
    xxhash64,
    zeroifnull,
)

from tillbook.functions.dates import to_day
from tillbook.functions.labels import has_churned
from tillbook.functions.measures import (
    growth_pct,
    max_by_weight,
    percent,
    safe_divide,
    total,
)
from tillbook.operators import rfm
from tillbook.operators.cleaning import drop_nulls
from tillbook.operators.joins import collect_literal
from tillbook.operators.periods import fill_gaps, time_series_window
from tillbook.operators.ranking import top_k
from tillbook.operators.sales import aggregate_monthly_sales, aggregate_sales
from tillbook.operators.tasks import repartition_and_group, estimate_tasks_for_table
from tillbook.sources.scratch import materialize

# Each day is compared with the same weekday over this many preceding weeks.
BASELINE_WEEKS = 7
# Ratio of standard deviation to median absolute deviation (MAD) for normally distributed values.
_MAD_SCALE_FACTOR = 1.4826
# Number of hash buckets for counting a product's buyers, to avoid skew from best sellers.
BUYER_BUCKETS = 32


def top_countries(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` countries by sales. Shares are of all sales, including null countries."""
    country_sales = materialize(aggregate_sales(lines, "country"))
    total_sales = country_sales.agg(F.sum("sales")).scalar()
    return top_k(
        drop_nulls(country_sales, "country"), k, [desc("sales"), "country"]
    ).select(
        "rank", "country", "sales", percent("sales", total_sales).alias("share_pct")
    )


def compute_monthly_growth(lines: DataFrame) -> DataFrame:
    """Compute each country's sales, growth and rank for every month since its first sale."""
    monthly = materialize(
        aggregate_monthly_sales(drop_nulls(lines, "country"), "country")
    )
    filled = fill_gaps(
        monthly, "month", ["country"], until=collect_literal(monthly, F.max("month"))
    )
    previous_sales = lag("sales").over(time_series_window("month", ["country"]))
    # Each window partition has one row per country.
    rank_window = Window.partitionBy("month").orderBy(desc("sales"))
    return filled.withColumns(
        {
            "growth_pct": growth_pct("sales", previous_sales),
            "rank": rank().over(rank_window),
        }
    )


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return each country's ``k`` best sellers, split by high-value and standard customers."""
    customers = rfm.with_value_label(rfm.materialize_customer_spend(lines))
    valid_lines = drop_nulls(lines, "country", "stock_code").select(
        "customer_id", "country", "stock_code", "sales"
    )
    group_cols = ["country", "is_top_20"]
    num_tasks = estimate_tasks_for_table(lines)
    labelled = rfm.label_lines(valid_lines, customers, ["is_top_20"]).withColumn(
        "lot", pmod(xxhash64("customer_id"), lit(BUYER_BUCKETS))
    )
    bucket_totals = repartition_and_group(
        labelled, num_tasks, *group_cols, "stock_code", "lot"
    ).agg(F.sum("sales").alias("sales"), count_distinct("customer_id").alias("buyers"))
    product_totals = repartition_and_group(
        bucket_totals, num_tasks, *group_cols, "stock_code"
    ).agg(F.sum("sales").alias("sales"), total("buyers").alias("buyers"))
    top_products = top_k(product_totals, k, [desc("sales"), "stock_code"], group_cols)
    return top_products.select(*group_cols, "rank", "stock_code", "sales", "buyers")


def score_customers_by_country(lines: DataFrame) -> DataFrame:
    """Compute customer RFM scores within each country, using only that country's lines."""
    valid_lines = drop_nulls(lines, "country", "invoice_date")
    return rfm.build_scored_customers(valid_lines, ["country"]).drop("status")


def compute_churn_by_market(lines: DataFrame) -> DataFrame:
    """Compute churn by value label and ``market``, the country where a customer has spent most."""
    customers = (
        rfm.aggregate_customer_spend(lines, ["country"])
        .groupBy("customer_id")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            max_by_weight("country", "monetary").alias("market"),
            F.sum("monetary").alias("monetary"),
        )
    )
    is_churned = has_churned()
    return (
        rfm.with_labels(materialize(customers))
        .groupBy("market", "is_top_20")
        .agg(
            count("*").alias("customers"),
            count_if(is_churned).alias("churned"),
            percent(count_if(is_churned), count("*")).alias("churn_rate"),
            total("monetary", where=is_churned).alias("churned_sales"),
        )
    )


def compute_seasonality(lines: DataFrame) -> DataFrame:
    """Compute each country's mean daily sales by month of year, indexed to its overall mean."""
    day = to_day("invoice_date")
    monthly_sales = materialize(
        drop_nulls(lines, "country", "invoice_date")
        .groupBy("country", month(day).alias("month_of_year"))
        .agg(
            F.sum("sales").alias("sales"),
            F.min(day).alias("first"),
            F.max(day).alias("last"),
        )
    )
    days_by_month = (
        monthly_sales.agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select(
            "first", explode(sequence(lit(0), datediff("last", "first"))).alias("step")
        )
        .groupBy(month(date_add("first", "step")).alias("month_of_year"))
        .agg(count("*").cast("int").alias("days"))
    )
    # Both collected lists hold at most twelve entries.
    calendar = days_by_month.agg(collect_list(struct("month_of_year", "days"))).scalar()
    sales_by_month = map_from_entries(collect_list(struct("month_of_year", "sales")))
    country_months = (
        monthly_sales.groupBy("country")
        .agg(sales_by_month.alias("by_month"))
        .withColumn("calendar", calendar)
        .select("country", "by_month", inline("calendar"))
        .withColumn("sales", zeroifnull(try_element_at("by_month", "month_of_year")))
    )
    country_window = Window.partitionBy("country")
    daily_sales = safe_divide("sales", "days")
    baseline = safe_divide(
        F.sum("sales").over(country_window), F.sum("days").over(country_window)
    )
    return country_months.select(
        "country",
        "month_of_year",
        "days",
        daily_sales.alias("daily_sales"),
        safe_divide(daily_sales, baseline).alias("season_index"),
    )


def detect_order_anomalies(lines: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Find days where a country's order count is at least ``threshold`` deviations from baseline.

    The baseline (``usual``) is the median for that weekday over the preceding weeks, so that one
    outlier does not mask the next. The deviation is the scaled MAD over the same window, floored
    at the Poisson noise level to allow for low order counts.
    """
    daily_orders = materialize(
        drop_nulls(lines, "country", "invoice_date")
        .groupBy("country", to_day("invoice_date").alias("day"))
        .agg(count_distinct("invoice_no").alias("orders"))
    )
    weekday_window = Window.partitionBy("country", weekday("day")).orderBy("day")
    prior_counts = collect_list("orders").over(
        weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    )
    median_index = BASELINE_WEEKS // 2
    mad = f"get(sort_array(transform(earlier, n -> abs(n - usual))), {median_index})"
    deviation = f"greatest({_MAD_SCALE_FACTOR}D * {mad}, sqrt(usual + 1))"
    return (
        fill_gaps(
            daily_orders,
            "day",
            ["country"],
            until=collect_literal(daily_orders, F.max("day")),
        )
        .withColumn("earlier", prior_counts)
        .filter(size("earlier") == BASELINE_WEEKS)
        .withColumn("usual", expr(f"get(sort_array(earlier), {median_index})"))
        .selectExpr(
            "country",
            "day",
            "orders",
            "usual",
            f"(orders - usual) / {deviation} AS score",
        )
        .filter(F.abs("score") >= threshold)
    )
