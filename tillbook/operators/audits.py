"""Data quality audits of the rows cleaning drops and the issues it leaves. All take raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillbook import rules
from tillbook.functions.columns import alias_columns, explode_records
from tillbook.functions.dates import to_day, elapsed_seconds, to_month_start
from tillbook.functions.measures import line_sales, percent, total
from tillbook.operators.cleaning import drop_nulls, is_clean, is_paid, is_return
from tillbook.operators.quantiles import compute_percentiles
from tillbook.operators.tasks import repartition_and_group, estimate_tasks_for_table
from tillbook.schema import LINE_COLUMNS
from tillbook.sources.scratch import materialize


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Count the lines read, dropped by each rule and retained under the basic and scored presets.

    A dropped line is attributed to the first rule it fails. Both presets are computed in one scan.
    """
    has_customer = isnotnull("customer_id")
    per_customer = raw.groupBy("customer_id").agg(
        count("*").alias("lines"),
        count_if(has_customer & expr("quantity > 0")).alias(rules.BASIC.name),
        count_if(is_clean()).alias(rules.SCORED.name),
    )
    presets = (rules.BASIC.name, rules.SCORED.name)
    totals = per_customer.agg(
        total("lines").alias("raw_lines"),
        total("lines", where=has_customer).alias("known"),
        *[total(preset).alias(f"{preset}_lines") for preset in presets],
        *[count_if(col(preset) > 0).alias(f"{preset}_customers") for preset in presets],
    )
    return totals.select(
        explode_records(
            {
                "preset": lit(preset),
                "raw_lines": "raw_lines",
                "no_customer": expr("raw_lines - known"),
                "bad_quantity": expr("known - basic_lines"),
                "bad_price": expr(f"basic_lines - {preset}_lines"),
                "clean_lines": f"{preset}_lines",
                "customers": f"{preset}_customers",
                "enough_lines": col(f"{preset}_lines") > rules.MIN_LINE_COUNT,
            }
            for preset in presets
        )
    )


def compute_monthly_quality(raw: DataFrame) -> DataFrame:
    """Return monthly invalid line counts and the share of paid sales lost by dropping guests."""
    is_guest = isnull("customer_id")
    metrics = alias_columns(
        lines=count("*"),
        no_customer=count_if(is_guest),
        returns=count_if(is_return()),
        bad_price=count_if(expr("unit_price IS NULL OR unit_price <= 0")),
        clean_lines=count_if(is_clean()),
        guest_sales_pct=percent(
            total(line_sales(), where=is_paid() & is_guest),
            total(line_sales(), where=is_paid()),
        ),
    )
    return raw.groupBy(to_month_start("invoice_date").alias("month")).agg(*metrics)


def find_duplicate_lines(raw: DataFrame) -> DataFrame:
    """Return lines that occur more than once, with the extra sales their duplicates add."""
    extra_sales = when(is_clean(), expr("copies - 1") * line_sales()).otherwise(0)
    grouped = repartition_and_group(raw, estimate_tasks_for_table(raw), *LINE_COLUMNS)
    duplicates = grouped.agg(count("*").alias("copies")).filter("copies > 1")
    return duplicates.withColumn("extra_sales", extra_sales)


def find_inconsistent_invoices(raw: DataFrame) -> DataFrame:
    """Return invoices that span multiple customers, countries or days."""
    num_tasks = estimate_tasks_for_table(raw)
    attribute_cols = ("customer_id", "country", "day")
    dated_lines = drop_nulls(raw, "invoice_no").withColumn(
        "day", to_day("invoice_date")
    )
    # Pre-aggregate so most invoices collapse to one row before the three attributes are unpivoted.
    pre_aggregated = repartition_and_group(
        dated_lines, num_tasks, "invoice_no", *attribute_cols
    ).agg(
        *alias_columns(
            lines=count("*"), first=F.min("invoice_date"), last=F.max("invoice_date")
        )
    )
    unpivoted = pre_aggregated.selectExpr(
        "invoice_no",
        """stack(3, customer_id, NULL, NULL, lines, first, last,
                    NULL, country, NULL, NULL, NULL, NULL,
                    NULL, NULL, day, NULL, NULL, NULL)
           AS (customer_id, country, day, lines, first, last)""",
    )
    distinct_values = repartition_and_group(
        unpivoted, num_tasks, "invoice_no", *attribute_cols
    ).agg(
        *alias_columns(lines=F.sum("lines"), first=F.min("first"), last=F.max("last"))
    )
    metrics = alias_columns(
        lines=F.sum("lines"),
        customers=count("customer_id"),
        countries=count("country"),
        days=count("day"),
        first_date=F.min("first"),
        last_date=F.max("last"),
    )
    invoices = repartition_and_group(distinct_values, num_tasks, "invoice_no").agg(
        *metrics
    )
    return invoices.filter("greatest(customers, countries, days) > 1")


def find_recoverable_guest_sales(raw: DataFrame) -> DataFrame:
    """Aggregate, per customer, paid lines with no customer ID on invoices with only that customer.

    Cleaning drops these lines as guest sales, although the ID can be inferred from the invoice.
    """
    is_unattributed = isnull("customer_id") & is_paid()
    invoices = drop_nulls(raw, "invoice_no").groupBy("invoice_no")
    invoices = invoices.agg(
        *alias_columns(
            customer_id=F.min("customer_id"), highest_id=F.max("customer_id")
        ),
        *alias_columns(
            lines=count_if(is_unattributed),
            sales=total(line_sales(), where=is_unattributed),
        ),
    )
    metrics = alias_columns(
        invoices=count("*"),
        recovered_lines=F.sum("lines"),
        recovered_sales=F.sum("sales"),
    )
    recoverable = invoices.filter("lines > 0 AND customer_id = highest_id")
    return recoverable.groupBy("customer_id").agg(*metrics)


def compute_feed_lateness(
    feed: DataFrame, allowed_hours: int = rules.ALLOWED_LATENESS_HOURS
) -> DataFrame:
    """Return redelivery counts and invoice-to-send delay statistics for each send date."""
    messages = materialize(
        feed.groupBy("message_id", "sent_at", "invoice_date")
        .count()
        .select(
            to_day("sent_at").alias("day"),
            elapsed_seconds("invoice_date", "sent_at").cast("double").alias("delay"),
            "count",
        )
    )
    delay = col("delay")
    counts = alias_columns(
        messages=count("*"),
        redeliveries=F.sum(expr("count - 1")),
        undated=count_if(delay.isNull()),
        future_dated=count_if(delay < 0),
        late=count_if(delay > allowed_hours * 3600),
    )
    percentiles = compute_percentiles(
        messages.filter(delay >= 0), ["delay"], (50, 99), ["day"]
    )
    percentiles = percentiles.select(
        "day", *alias_columns(median_delay="p50", p99_delay="p99")
    )
    return messages.groupBy("day").agg(*counts).join(percentiles, "day", "left")
