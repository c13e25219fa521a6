"""Customer retention, churn and cohort analysis.

Each operator first aggregates to one row per customer and day or month. This bounds each
customer's window by the date range, even when the lines are heavily skewed towards one account.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    first,
    isnull,
    lag,
    lead,
    lit,
    median,
    product,
    row_number,
    when,
    zeroifnull,
)

from tillbook import rules
from tillbook.functions.columns import alias_columns, explode_records
from tillbook.functions.dates import (
    add_days,
    to_day,
    elapsed_days,
    calendar_months_between,
    to_quarter_start,
)
from tillbook.functions.labels import has_churned
from tillbook.functions.measures import percent, safe_divide, total
from tillbook.operators import rfm
from tillbook.operators.cleaning import drop_nulls
from tillbook.operators.joins import collect_literal, lookup_join
from tillbook.operators.periods import fill_gaps, time_series_window
from tillbook.operators.sales import aggregate_monthly_sales
from tillbook.operators.tasks import estimate_tasks_for_table
from tillbook.sources.scratch import materialize

CUSTOMER_KEY = ("customer_id",)


def latest_purchase(lines: DataFrame) -> Column:
    """Return the latest invoice timestamp as a scalar subquery."""
    return lines.agg(F.max("invoice_date")).scalar()


def aggregate_purchase_days(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per customer and purchase ``day``, with ``first_at`` and ``last_at``."""
    return (
        drop_nulls(lines, "invoice_date")
        .groupBy(*by, "customer_id", to_day("invoice_date").alias("day"))
        .agg(
            F.min("invoice_date").alias("first_at"),
            F.max("invoice_date").alias("last_at"),
        )
    )


def merge_active_periods(
    intervals: DataFrame, churn_days: int = rules.CHURN_DAYS
) -> DataFrame:
    """Merge each customer's purchase intervals that are at most ``churn_days`` apart.

    Intervals run from ``first_at`` to ``last_at`` and may overlap, so purchase days can be merged
    into existing active periods. ``next_at`` is the start of the customer's next period, if any.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "returns", col("first_at") > add_days(previous_end, churn_days)
        )
        .withColumn("spell", count_if("returns").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("next_at", lead("first_at").over(customer_window))
        .drop("spell")
    )


def status_history(lines: DataFrame, churn_days: int = rules.CHURN_DAYS) -> DataFrame:
    """Build an SCD Type 2 history of active and churned periods; current rows have no ``valid_to``."""
    churn_time = add_days("last_at", churn_days)
    active_periods = merge_active_periods(
        aggregate_purchase_days(lines), churn_days
    ).withColumn("churned_at", when(churn_time <= latest_purchase(lines), churn_time))
    status_records = explode_records(
        [
            {
                "valid_from": "first_at",
                "valid_to": "churned_at",
                "status": lit(rules.ACTIVE),
            },
            {
                "valid_from": "churned_at",
                "valid_to": "next_at",
                "status": lit(rules.CHURNED),
            },
        ]
    )
    return drop_nulls(
        active_periods.select("customer_id", status_records), "valid_from"
    )


def _compute_purchase_gaps(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each customer purchase ``day`` with the gaps in days ``before`` and ``after`` it."""
    customer_window = time_series_window("day", [*by, *CUSTOMER_KEY])
    return aggregate_purchase_days(lines, by).select(
        *by,
        "day",
        datediff("day", lag("day").over(customer_window)).alias("before"),
        datediff(lead("day").over(customer_window), "day").alias("after"),
    )


def count_rolling_buyers(
    lines: DataFrame, by: Sequence[str] = (), window_sizes: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Compute exact distinct buyer counts over rolling ``n``-day windows, as ``buyers_<n>d``.

    Uses running sums of entries and exits to avoid exploding each customer into every window. A
    customer enters on their first purchase or after a gap of more than ``n`` days, and exits ``n``
    days after a purchase if they have not bought again.
    """
    counts = [
        count_if(expr(f"{gap} IS NULL OR {gap} > {size:d}")).alias(f"{name}_{size}")
        for size in window_sizes
        for name, gap in (("came", "before"), ("went", "after"))
    ]
    daily_changes = materialize(
        _compute_purchase_gaps(lines, by).groupBy(*by, "day").agg(*counts)
    )

    def running_total(column: str, lag_days: int) -> Column:
        window = time_series_window("day", by).rowsBetween(
            Window.unboundedPreceding, -lag_days
        )
        return zeroifnull(F.sum(column).over(window))

    buyers = {
        f"buyers_{n}d": running_total(f"came_{n}", 0) - running_total(f"went_{n}", n)
        for n in window_sizes
    }
    daily_series = fill_gaps(
        daily_changes, "day", by, until=collect_literal(daily_changes, F.max("day"))
    )
    return daily_series.select(*by, "day", *alias_columns(**buyers))


def compute_daily_churn(
    lines: DataFrame, churn_days: int = rules.CHURN_DAYS
) -> DataFrame:
    """Compute the daily churn rate from running totals of new, churned and reactivated customers."""
    gaps = _compute_purchase_gaps(lines)
    daily_changes = gaps.groupBy("day").agg(
        count_if(isnull("before")).alias("new_customers"),
        count_if(col("before") > churn_days).alias("won_back"),
        count_if(isnull("after") | (col("after") > churn_days)).alias("fell_silent"),
    )
    daily_window = time_series_window("day")
    customer_count = F.sum("new_customers").over(daily_window)
    churned_count = F.sum(expr("newly_churned - won_back")).over(daily_window)
    return (
        fill_gaps(daily_changes, "day")
        .withColumn(
            "newly_churned", lag("fell_silent", churn_days, 0).over(daily_window)
        )
        .select(
            "day",
            customer_count.alias("customers"),
            "new_customers",
            churned_count.alias("churned"),
            "newly_churned",
            "won_back",
            percent(churned_count, customer_count).alias("churn_rate"),
        )
    )


def sweep_churn_thresholds(
    lines: DataFrame, thresholds: Sequence[int] = range(30, 361, 30)
) -> DataFrame:
    """Count churned customers and reactivations for each inactivity threshold in days."""
    next_at = lead("first_at").over(time_series_window("day", CUSTOMER_KEY))
    gap_counts = (
        aggregate_purchase_days(lines)
        .withColumn("next_at", next_at)
        .withColumn(
            "days", elapsed_days("last_at", coalesce("next_at", latest_purchase(lines)))
        )
        .groupBy("days")
        .agg(
            count("next_at").alias("ended"),
            count_if(isnull("next_at")).alias("lasting"),
        )
    )
    # A zero-count placeholder row keeps every threshold in the report when there are no customers.
    padded = gap_counts.union(lines.sparkSession.sql("SELECT 0L, 0L, 0L"))
    meets_threshold = expr("days >= limit_days")
    churned_count = total("lasting", meets_threshold)
    reactivations = total("ended", meets_threshold)
    return (
        padded.withColumn("limit_days", explode(lit(list(thresholds))))
        .groupBy("limit_days")
        .agg(
            churned_count.alias("churned"),
            percent(churned_count, F.sum("lasting")).alias("churn_rate"),
            reactivations.alias("comebacks"),
            percent(reactivations, reactivations + churned_count).alias("comeback_pct"),
        )
    )


def purchase_rhythm(lines: DataFrame, churn_days: int = rules.CHURN_DAYS) -> DataFrame:
    """Compute the median and longest gap between purchases for each repeat customer.

    A customer is ``overdue`` if inactive for more than their longest gap but not yet churned.
    """
    gap = datediff("day", lag("day").over(time_series_window("day", CUSTOMER_KEY)))
    customers = (
        aggregate_purchase_days(lines)
        .withColumn("gap", gap)
        .filter("gap IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            (count("*") + 1).alias("purchase_days"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            F.max("day").alias("last_day"),
        )
    )
    inactive_days = col("silent_days")
    return (
        customers.withColumn(
            "silent_days", datediff(to_day(latest_purchase(lines)), "last_day")
        )
        .withColumn(
            "overdue",
            (inactive_days > col("longest_gap")) & (inactive_days < churn_days),
        )
        .drop("last_day")
    )


def reorder_reminders(
    lines: DataFrame, min_purchases: int = 3, days_ahead: int = 14
) -> DataFrame:
    """Return each customer's repeat purchases that are due for reorder within ``days_ahead``.

    A reminder expires once it is more than ``usual_gap`` days overdue.
    """
    as_of_date = to_day(latest_purchase(lines))
    mean_gap = safe_divide(
        datediff("last_bought", "first_bought"), col("purchases") - 1
    )
    # Neither aggregation reduces the row count much, so repartition once to share a single shuffle.
    purchases = drop_nulls(lines, "stock_code").repartition(
        estimate_tasks_for_table(lines), "customer_id", "stock_code"
    )
    return (
        aggregate_purchase_days(purchases, ["stock_code"])
        .groupBy("customer_id", "stock_code")
        .agg(
            *alias_columns(
                purchases=count("*"),
                first_bought=F.min("day"),
                last_bought=F.max("day"),
            )
        )
        .filter(col("purchases") >= min_purchases)
        .withColumn("usual_gap", ceil(mean_gap).cast("int"))
        .withColumn("due_on", date_add("last_bought", "usual_gap"))
        .filter(datediff("due_on", as_of_date).between(-col("usual_gap"), days_ahead))
        .drop("first_bought")
    )


def repeat_purchase_survival(lines: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier curve of time to second purchase, by quarter of first purchase."""
    customer_window = time_series_window("day", CUSTOMER_KEY)
    observation_end = coalesce("second", to_day(latest_purchase(lines)))
    duration_counts = (
        aggregate_purchase_days(lines)
        .withColumns(
            {
                "visit": row_number().over(customer_window),
                "second": lead("day").over(customer_window),
            }
        )
        .filter("visit = 1")
        .withColumn("wait_days", datediff(observation_end, "day"))
        .groupBy(to_quarter_start("day").alias("cohort"), "wait_days")
        .agg(count("*").alias("members"), count("second").alias("repeats"))
    )
    at_risk_window = Window.partitionBy("cohort").orderBy(desc("wait_days"))
    survival = product(1 - safe_divide("repeats", "at_risk")).over(
        time_series_window("wait_days", ["cohort"])
    )
    return (
        duration_counts.withColumn("at_risk", F.sum("members").over(at_risk_window))
        .filter("repeats > 0")
        .select(
            "cohort", "wait_days", "at_risk", "repeats", survival.alias("still_waiting")
        )
    )


def compute_cohort_value(lines: DataFrame) -> DataFrame:
    """Compute monthly buyers, sales, retention and lifetime value per first-purchase cohort."""
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_activity = materialize(
        aggregate_monthly_sales(lines, "customer_id")
        .withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(count("*").alias("buyers"), F.sum("sales").alias("sales"))
    )
    cohort_window = time_series_window("month", ["cohort"])
    cohort_size = first("buyers").over(cohort_window)
    return fill_gaps(
        cohort_activity,
        "month",
        ["cohort"],
        until=collect_literal(cohort_activity, F.max("month")),
    ).select(
        "cohort",
        calendar_months_between("cohort", "month").alias("age_months"),
        cohort_size.alias("cohort_size"),
        "buyers",
        "sales",
        percent("buyers", cohort_size).alias("retention_pct"),
        safe_divide(F.sum("sales").over(cohort_window), cohort_size).alias(
            "lifetime_value"
        ),
    )


def build_sales_bridge(lines: DataFrame) -> DataFrame:
    """Break down month-over-month sales changes by new, reactivated, retained and lost customers."""
    customer_window = time_series_window("month", CUSTOMER_KEY)
    customer_sales = aggregate_monthly_sales(lines, "customer_id").withColumns(
        {
            "away": calendar_months_between(
                lag("month").over(customer_window), "month"
            ),
            "before": lag("sales").over(customer_window),
        }
    )
    is_retained = expr("away = 1")
    monthly_totals = customer_sales.groupBy("month").agg(
        F.sum("sales").alias("sales"),
        total("sales", where=isnull("away")).alias("new_sales"),
        total("sales", where=expr("away > 1")).alias("returning_sales"),
        total(expr("greatest(sales - before, 0)"), where=is_retained).alias("growth"),
        total(expr("greatest(before - sales, 0)"), where=is_retained).alias("decline"),
        total("before", where=is_retained).alias("carried"),
    )
    lost_sales = lag("sales", 1, 0).over(time_series_window("month")) - col("carried")
    return (
        fill_gaps(monthly_totals, "month")
        .withColumn("lost_sales", lost_sales)
        .drop("carried")
    )


def entry_product_retention(lines: DataFrame) -> DataFrame:
    """Compute repeat rate, churn rate and lifetime value by product bought on a customer's first day."""
    lines = drop_nulls(lines, "invoice_date").withColumn("day", to_day("invoice_date"))
    customers = materialize(
        lines.groupBy("customer_id").agg(
            F.min("day").alias("day"),
            F.max("invoice_date").alias("last_purchase"),
            F.sum("sales").alias("monetary"),
        )
    )
    outcomes = rfm.with_recency(customers).select(
        "customer_id",
        "day",
        "monetary",
        (to_day("last_purchase") > col("day")).alias("repeated"),
        has_churned().alias("churned"),
    )
    purchases = drop_nulls(lines, "stock_code").select(
        "customer_id", "day", "stock_code"
    )
    customer_count = count("*")
    return (
        lookup_join(purchases, outcomes, ["customer_id", "day"])
        .distinct()
        .groupBy("stock_code")
        .agg(
            customer_count.alias("customers"),
            percent(count_if("repeated"), customer_count).alias("repeat_pct"),
            percent(count_if("churned"), customer_count).alias("churn_rate"),
            safe_divide(F.sum("monetary"), customer_count).alias("mean_lifetime_value"),
        )
    )
