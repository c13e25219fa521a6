"""Reports on cancellations and returns. All take raw lines, since cleaning drops these records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    negative,
    when,
)

from tillbook.functions.columns import alias_columns, explode_records
from tillbook.functions.dates import to_day, elapsed_days, to_month_start
from tillbook.functions.measures import line_sales, percent, total
from tillbook.operators import cleaning
from tillbook.operators.cleaning import drop_nulls, is_paid, is_return
from tillbook.operators.joins import lookup_join
from tillbook.operators.periods import time_series_window
from tillbook.operators.ranking import forward_fill
from tillbook.operators.sales import aggregate_monthly_sales
from tillbook.sources.scratch import materialize

CUSTOMER_PRODUCT_KEY = ("customer_id", "stock_code")
TIMELINE_KEY = (*CUSTOMER_PRODUCT_KEY, "invoice_date")


def compute_return_rates(raw: DataFrame) -> DataFrame:
    """Compute return rates per product from lines with a positive price, including guest orders."""
    is_returned = is_return()
    aggregations = alias_columns(
        sold_units=total("quantity", where=~is_returned),
        returned_lines=count_if(is_returned),
        returned_units=negative(total("quantity", where=is_returned)),
        returned_value=negative(total(line_sales(), where=is_returned)),
    )
    priced_lines = drop_nulls(
        cleaning.keep_positive_price(raw), "stock_code", "quantity"
    )
    product_totals = priced_lines.groupBy("stock_code").agg(*aggregations)
    return product_totals.withColumn(
        "return_rate", percent("returned_units", "sold_units")
    )


def _filter_pairs_with_returns(raw: DataFrame) -> DataFrame:
    """Keep the dated lines of customer-product pairs that have at least one return."""
    valid_lines = drop_nulls(raw, *TIMELINE_KEY, "quantity").select(
        *TIMELINE_KEY, "quantity", "unit_price"
    )
    returned_pairs = materialize(
        cleaning.filter_returns(valid_lines).select(*CUSTOMER_PRODUCT_KEY).distinct()
    )
    return lookup_join(valid_lines, returned_pairs, CUSTOMER_PRODUCT_KEY, "left_semi")


def match_returns(raw: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of the product at or before that time.

    This as-of join avoids a many-to-many join between returns and purchases. It puts both on one
    timeline per customer and product, then forward-fills the latest purchase.
    """
    returns = cleaning.filter_returns(raw).select(
        "invoice_no", *TIMELINE_KEY, "quantity", "unit_price"
    )
    events = (
        _filter_pairs_with_returns(raw.filter(is_paid() | is_return()))
        .groupBy(*TIMELINE_KEY)
        .agg(
            F.max(when(is_paid(), col("invoice_date"))).alias("purchased_at"),
            F.sum(when(is_paid(), col("quantity"))).alias("purchased_units"),
            bool_or(is_return()).alias("has_return"),
        )
    )
    timeline = forward_fill(
        events,
        "invoice_date",
        ["purchased_at", "purchased_units"],
        CUSTOMER_PRODUCT_KEY,
    )
    matches = materialize(drop_nulls(timeline.filter("has_return"), "purchased_at"))
    return lookup_join(returns, matches, TIMELINE_KEY, "left").select(
        *returns.columns,
        "purchased_at",
        "purchased_units",
        elapsed_days("purchased_at", "invoice_date").alias("days_held"),
    )


def restate_sales(raw: DataFrame) -> DataFrame:
    """Compute monthly sales net of attributed refunds, alongside the refunds booked each month.

    A refund is attributed to the month of its matched purchase, or to its own month if unmatched.
    For example, a December purchase returned in January reduces December's net sales.
    """
    refunds = match_returns(drop_nulls(raw, "customer_id", "invoice_date")).filter(
        "unit_price > 0"
    )
    refund_amount, zero = -line_sales(), lit(0)
    attributed_month = to_month_start(coalesce("purchased_at", "invoice_date"))
    entries = explode_records(
        [
            {
                "month": to_month_start("invoice_date"),
                "booked": refund_amount,
                "caused": zero,
            },
            {"month": attributed_month, "booked": zero, "caused": refund_amount},
        ]
    )
    aggregations = alias_columns(
        gross_sales=total("sales"),
        refunds_booked=total("booked"),
        refunds_caused=total("caused"),
        net_sales=total("sales") - total("caused"),
    )
    monthly_sales = aggregate_monthly_sales(cleaning.clean_lines(raw))
    ledger = monthly_sales.unionByName(
        refunds.select(entries), allowMissingColumns=True
    )
    return ledger.groupBy("month").agg(*aggregations)


def find_excess_returns(raw: DataFrame) -> DataFrame:
    """Find customers who returned more units of a product than they held at the time.

    The excess is the largest deficit in the running balance of units. The balance is computed
    daily, which tolerates out-of-order entries within a day and bounds the window size. Free items
    and lines with no price count as received.
    """
    balance = F.sum("units").over(time_series_window("day", CUSTOMER_PRODUCT_KEY))
    return (
        _filter_pairs_with_returns(raw)
        .groupBy(*CUSTOMER_PRODUCT_KEY, to_day("invoice_date").alias("day"))
        .agg(
            F.sum("quantity").alias("units"),
            total("quantity", is_return()).alias("returned"),
        )
        .withColumn("balance", balance)
        .groupBy(*CUSTOMER_PRODUCT_KEY)
        .agg(
            expr("-sum(returned) AS returned"),
            expr("-least(min(balance), 0) AS unbacked"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("returned").alias("returned_units"),
            F.sum("unbacked").alias("unbacked_units"),
            count_if(expr("unbacked > 0")).alias("unbacked_products"),
        )
        .filter("unbacked_units > 0")
    )
