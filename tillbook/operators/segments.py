"""Revenue analysis by customer segment, and audience selection for campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    negative,
    when,
    xxhash64,
)

from tillbook import rules
from tillbook.functions import labels
from tillbook.functions.columns import alias_columns, explode_records
from tillbook.functions.dates import add_days, shift_months
from tillbook.functions.measures import max_by_weight, percent, safe_divide, total
from tillbook.operators import cleaning, rfm
from tillbook.operators.cleaning import drop_nulls
from tillbook.operators.joins import collect_literal, collect_literals, lookup_join
from tillbook.operators.quantiles import (
    reaches_percentile,
    with_cut_points,
    drop_cut_points,
)
from tillbook.operators.ranking import with_running_totals, top_k, with_rank
from tillbook.operators.sales import aggregate_sales
from tillbook.sources.scratch import materialize

TOP_PERCENTILE = rules.HIGH_VALUE_PERCENTILE


def top_customers(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` customers by spend, breaking ties by ascending customer id."""
    spend_df = lines.groupBy("customer_id").agg(total("sales").alias("sales"))
    return top_k(spend_df, k, [desc("sales"), "customer_id"]).select(
        "rank", "customer_id", "sales"
    )


def compute_churn_rate(customers: DataFrame) -> DataFrame:
    """Compute the churn rate over customers. Counting lines would overweight frequent buyers."""
    churned_count = count_if(col("status") == rules.CHURNED)
    return customers.agg(
        *alias_columns(
            customers=count("*"),
            churned=churned_count,
            churn_rate=percent(churned_count, count("*")),
        )
    )


def compute_status_share(customers: DataFrame) -> DataFrame:
    """Compute the count and share of active and churned customers."""
    counts_df = customers.groupBy("status").agg(count("*").alias("customers"))
    global_window = Window.partitionBy()
    share = percent("customers", F.sum("customers").over(global_window))
    return counts_df.withColumn("share_pct", share)


def compute_revenue_share(customers: DataFrame) -> DataFrame:
    """Compute each value label's share of customers and of sales."""
    global_window = Window.partitionBy()
    totals = customers.groupBy("is_top_20").agg(
        count("*").alias("customers"), F.sum("monetary").alias("sales")
    )
    return totals.withColumns(
        {
            "customer_share_pct": percent(
                "customers", F.sum("customers").over(global_window)
            ),
            "sales_share_pct": percent("sales", F.sum("sales").over(global_window)),
        }
    )


def build_score_grid(scored_df: DataFrame) -> DataFrame:
    """Aggregate sales and total, churned and high-value customers per RFM score combination."""
    return scored_df.groupBy(*rfm.SCORES).agg(
        count("*").alias("customers"),
        F.sum("monetary").alias("sales"),
        count_if(col("status") == rules.CHURNED).alias("churned"),
        count_if(col("is_top_20") == rules.HIGH_VALUE).alias("high_value"),
    )


def with_named_segment(scored_df: DataFrame) -> DataFrame:
    """Add ``rfm_code`` (the concatenated scores) and ``named_segment`` for campaign targeting."""
    segment_cases = [
        when(col("r_score").isin(r_scores) & col("f_score").isin(f_scores), name)
        for name, (r_scores, f_scores) in rules.NAMED_SEGMENTS.items()
    ]
    return scored_df.withColumns(
        {"rfm_code": concat(*rfm.SCORES), "named_segment": coalesce(*segment_cases)}
    )


def compute_revenue_pareto(lines: DataFrame) -> DataFrame:
    """Rank all customers by descending spend, with cumulative shares of customers and sales."""
    ranked_df = with_running_totals(
        aggregate_sales(lines, "customer_id"),
        [desc("sales"), "customer_id"],
        {"rank": lit(1), "cumulative": "sales"},
    )
    return ranked_df.select(
        "customer_id",
        "sales",
        "rank",
        percent("rank", "rank_total").alias("customers_pct"),
        percent("cumulative", "cumulative_total").alias("cumulative_sales_pct"),
    )


def _with_labels_per_view(customers: DataFrame, *views: str) -> DataFrame:
    """Label customers for several views of their invoice lines at once.

    Each view requires ``<view>_spend`` and ``<view>_last`` and adds the flags ``<view>_high_value``
    and ``<view>_churned``. A null spend means that the customer is absent from the view.
    """
    customers = materialize(customers)
    latest_dates = collect_literals(
        customers.agg(*[F.max(f"{view}_last").alias(view) for view in views])
    )
    flags = {}
    for view in views:
        is_churned = labels.has_churned(
            labels.recency(f"{view}_last", latest_dates[view])
        )
        flags[f"{view}_high_value"] = reaches_percentile(
            f"{view}_spend", TOP_PERCENTILE
        )
        flags[f"{view}_churned"] = when(isnotnull(f"{view}_spend"), is_churned)
    cut_points_df = with_cut_points(
        customers, [f"{view}_spend" for view in views], [TOP_PERCENTILE]
    )
    return drop_cut_points(cut_points_df.withColumns(flags))


def compare_presets(raw_lines: DataFrame) -> DataFrame:
    """Return the customers whose labels differ between the basic and scored presets."""
    is_paid = cleaning.is_paid()
    shifted_date = shift_months("invoice_date", rules.SCORED.shift_months)
    customers = (
        cleaning.clean_lines(raw_lines, rules.BASIC)
        .groupBy("customer_id")
        .agg(
            total("sales").alias("basic_spend"),
            F.max("invoice_date").alias("basic_last"),
            F.sum(when(is_paid, col("sales"))).alias("scored_spend"),
            F.max(when(is_paid, shifted_date)).alias("scored_last"),
        )
    )
    labels_match = (
        "basic_high_value <=> scored_high_value AND basic_churned <=> scored_churned"
    )
    columns = [
        f"{p}_{c}"
        for c in ("spend", "high_value", "churned")
        for p in ("basic", "scored")
    ]
    labelled_df = _with_labels_per_view(customers, "basic", "scored")
    return labelled_df.filter(f"NOT ({labels_match})").select("customer_id", *columns)


def compute_label_migration(
    lines: DataFrame, days: int = rules.CHURN_DAYS
) -> DataFrame:
    """Count customer transitions between (value, status) labels over the last ``days`` days."""
    lines = drop_nulls(lines, "invoice_date")
    in_baseline = col("invoice_date") <= collect_literal(
        lines, add_days(F.max("invoice_date"), -days)
    )
    customers = lines.groupBy("customer_id").agg(
        F.sum("sales").alias("now_spend"),
        F.max("invoice_date").alias("now_last"),
        F.sum(when(in_baseline, col("sales"))).alias("before_spend"),
        F.max(when(in_baseline, col("invoice_date"))).alias("before_last"),
    )
    new_customer_case = when(isnull("before_spend"), rules.NEW)
    transition_cols = alias_columns(
        value_before=new_customer_case.otherwise(
            labels.segment_label("before_high_value")
        ),
        status_before=new_customer_case.otherwise(
            labels.churn_status_label("before_churned")
        ),
        value_now=labels.segment_label("now_high_value"),
        status_now=labels.churn_status_label("now_churned"),
    )
    return (
        _with_labels_per_view(customers, "before", "now")
        .groupBy(*transition_cols)
        .agg(
            count("*").alias("customers"),
            (F.sum("now_spend") - total("before_spend")).alias("sales_since"),
        )
    )


def compute_net_customer_value(raw_lines: DataFrame) -> DataFrame:
    """Compute each purchasing customer's spend and value label before and after refunds."""
    priced_lines = cleaning.with_sales(
        cleaning.keep_positive_price(cleaning.drop_missing_customer(raw_lines))
    )
    customers = materialize(
        priced_lines.groupBy("customer_id")
        .agg(
            total("sales", where=expr("quantity > 0")).alias("gross_sales"),
            negative(total("sales", where=expr("quantity < 0"))).alias("refunds"),
        )
        .filter("gross_sales > 0")
        .withColumn("net_sales", expr("gross_sales - refunds"))
    )
    return with_cut_points(
        customers, ["gross_sales", "net_sales"], [TOP_PERCENTILE]
    ).select(
        *customers.columns,
        labels.segment_label(reaches_percentile("gross_sales", TOP_PERCENTILE)).alias(
            "gross_label"
        ),
        labels.segment_label(reaches_percentile("net_sales", TOP_PERCENTILE)).alias(
            "net_label"
        ),
    )


def filter_lines_by_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the invoice lines whose customer is in the materialized ``customers`` table."""
    matched_lines = lookup_join(
        lines, customers.select("customer_id"), ["customer_id"], "left_semi"
    )
    return matched_lines.select(*lines.columns)


def build_win_back_audience(lines: DataFrame) -> DataFrame:
    """Rank churned high-value customers by spend, with their top country and product by spend."""
    churned_high_value_df = (
        rfm.build_labelled_customers(lines)
        .filter((col("is_top_20") == rules.HIGH_VALUE) & labels.has_churned())
        .select("customer_id", col("monetary").alias("sales"), "last_purchase")
    )
    audience_df = materialize(
        with_rank(
            churned_high_value_df, [desc("sales"), "customer_id"], name="priority"
        )
    )
    null_string = lit(None).cast("string")
    exploded_dimensions = explode_records(
        [
            {"country": "country", "stock_code": null_string},
            {"country": null_string, "stock_code": "stock_code"},
        ]
    )
    spend_df = filter_lines_by_customers(lines, audience_df).select(
        "customer_id", "sales", exploded_dimensions
    )
    favourites_df = (
        aggregate_sales(spend_df, "customer_id", "country", "stock_code")
        .groupBy("customer_id")
        .agg(
            *[
                max_by_weight(name, "sales").alias(name)
                for name in ("country", "stock_code")
            ]
        )
    )
    return audience_df.join(favourites_df, "customer_id").select(
        "customer_id", "priority", "sales", "last_purchase", "country", "stock_code"
    )


def sample_customers(
    customers: DataFrame, downsample_factor: int = 10, seed: int = 42
) -> DataFrame:
    """Return a sample of customers stratified by value label and churn status.

    One in ``downsample_factor`` customers, rounded up, is sampled from each stratum. Selection
    uses a hash of the seed and customer id, so it is deterministic. ``weight`` scales sample
    metrics up to the full population.
    """
    hashed_df = customers.select(
        "customer_id",
        *rfm.LABELS,
        col("monetary").alias("sales"),
        xxhash64(lit(seed), "customer_id").alias("ticket"),
    )
    sample_size = expr(
        f"(rank_total + {downsample_factor - 1:d}) DIV {downsample_factor:d}"
    )
    return (
        with_rank(hashed_df, ["ticket", "customer_id"], rfm.LABELS)
        .filter(col("rank") <= sample_size)
        .select(
            "customer_id",
            *rfm.LABELS,
            "sales",
            safe_divide("rank_total", sample_size).alias("weight"),
        )
    )
