"""Price history, mispricing detection and price-volume-mix analysis.

The lines have no list price, so it is inferred from the prices charged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillbook.functions.columns import alias_columns
from tillbook.functions.dates import to_day, to_month_index, to_month_start
from tillbook.functions.measures import growth_pct, max_by_weight, safe_divide, total
from tillbook.operators.cleaning import drop_nulls
from tillbook.operators.joins import lookup_join
from tillbook.operators.periods import fill_gaps, time_series_window
from tillbook.sources.scratch import materialize

# A product is discounted when it sells at or below this fraction of its baseline price, which is
# the highest of its modal prices over its previous three months with sales.
OFFER_PRICE_RATIO = 0.9
# A campaign day has discounts on at least this share of the products sold, and on at least two.
CAMPAIGN_SHARE = 0.25


def _count_invoices_by_price(lines: DataFrame) -> DataFrame:
    """Count ``invoices`` per product, ``day`` and unit price, and materialize the result."""
    invoice_count = greatest(count_distinct("invoice_no"), lit(1)).alias("invoices")
    dated = drop_nulls(lines, "stock_code", "invoice_date").withColumn(
        "day", to_day("invoice_date")
    )
    return materialize(
        dated.groupBy("stock_code", "day", "unit_price").agg(invoice_count)
    )


def _detect_campaign_days(price_counts: DataFrame) -> DataFrame:
    """Materialize campaign days with their median discounted-to-baseline price ratio, ``offer``."""
    with_month = price_counts.withColumn("month", to_month_start("day"))
    lookback_window = time_series_window("month", ["stock_code"]).rowsBetween(-3, -1)
    baselines = (
        with_month.groupBy("stock_code", "month", "unit_price")
        .count()
        .groupBy("stock_code", "month")
        .agg(max_by_weight("unit_price", "count").alias("usual"))
        .withColumn("usual", F.max("usual").over(lookback_window))
    )
    min_prices = with_month.groupBy("stock_code", "month", "day").agg(
        F.min("unit_price").alias("lowest")
    )
    # Integer percentages keep the median's aggregation buffer small.
    offer_pct = (
        f"IF(lowest <= {OFFER_PRICE_RATIO} * usual, 100 * lowest DIV usual, NULL)"
    )
    is_campaign = f"count({offer_pct}) >= greatest({CAMPAIGN_SHARE} * count(*), 2)"
    median = f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {offer_pct} DESC)"
    joined = lookup_join(
        min_prices,
        materialize(baselines),
        ["stock_code", "month"],
        skewed_like=with_month,
    )
    offer_ratio = expr(f"IF({is_campaign}, {median} / 100, NULL) AS offer")
    return materialize(drop_nulls(joined.groupBy("day").agg(offer_ratio), "offer"))


def _build_price_periods(price_counts: DataFrame, campaigns: DataFrame) -> DataFrame:
    # Rank prices by non-campaign invoice count; campaign invoices are only a fallback.
    weights = alias_columns(
        regular=total("invoices", isnull("offer")), invoices=F.sum("invoices")
    )
    sort_key = struct(
        *alias_columns(a=-col("regular"), b=-col("invoices"), price="unit_price")
    )
    modal_prices = (
        lookup_join(price_counts, campaigns, ["day"], "left")
        .groupBy("stock_code", to_month_start("day").alias("month"), "unit_price")
        .agg(*weights)
        .groupBy("stock_code", "month")
        .agg(F.min(sort_key).alias("leader"), F.max("regular").alias("regular"))
    )

    month_window = time_series_window("month", ["stock_code"])
    product_window = Window.partitionBy("stock_code")
    price = when(col("regular") > 0, col("leader.price"))
    adjacent_prices = [
        last(price, True).over(month_window.rowsBetween(Window.unboundedPreceding, -1)),
        first(price, True).over(month_window.rowsBetween(1, Window.unboundedFollowing)),
    ]
    confirmed = when((col("regular") > 1) | price.isin(*adjacent_prices), price)
    fallback = when(
        count("confirmed").over(product_window) == 0,
        F.min("leader").over(product_window),
    )
    previous_price = col("previous")
    return (
        modal_prices.withColumns(
            {"confirmed": confirmed, "first": F.min("month").over(product_window)}
        )
        .withColumn("list_price", coalesce("confirmed", fallback["price"]))
        .filter("list_price IS NOT NULL")
        .withColumn("previous", lag("list_price").over(month_window))
        .filter("list_price IS DISTINCT FROM previous")
        .select(
            "stock_code",
            when(previous_price.isNull(), col("first"))
            .otherwise(col("month"))
            .alias("valid_from"),
            lead("month").over(month_window).alias("valid_to"),
            "list_price",
            growth_pct("list_price", previous_price).alias("change_pct"),
        )
    )


def build_price_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's list price, with the change between periods.

    A month's modal non-campaign price starts a period once it is confirmed, either by a second
    invoice or by also being the mode in the previous or next month with sales. Until then the old
    price carries forward. A product with no confirmed price falls back to its best-supported one.
    ``valid_to`` is exclusive, and null for the current price.
    """
    price_counts = _count_invoices_by_price(lines)
    return _build_price_periods(price_counts, _detect_campaign_days(price_counts))


def find_mispriced_lines(lines: DataFrame, tolerance_pct: int = 25) -> DataFrame:
    """Find lines more than ``tolerance_pct`` from every effective price, with the ``excess`` paid.

    The effective prices are the list price from :func:`build_price_history` and, on a campaign day,
    that price with the day's discount. Prices can change mid-month, so both the old and new price
    are accepted around a change. Every dated line of a product is checked, however rarely it sells.
    """
    price_counts = _count_invoices_by_price(lines)
    campaigns = _detect_campaign_days(price_counts)
    period = struct("valid_from", "valid_to", "list_price")
    periods = _build_price_periods(price_counts, campaigns).groupBy("stock_code")
    periods = materialize(periods.agg(collect_list(period).alias("periods")))

    def within_tolerance(price: str) -> str:
        return f"100 * abs(unit_price - {price}) <= {tolerance_pct:d} * {price}"

    is_effective = (
        "month BETWEEN add_months(p.valid_from, -1) AND nvl(p.valid_to, month)"
    )
    price_matches = f"{within_tolerance('p.list_price')} OR nvl({within_tolerance('p.list_price * offer')}, false)"
    list_price = "array_max(filter(periods, p -> p.valid_from <= month)).list_price"
    output_cols = (
        "invoice_no",
        "customer_id",
        "stock_code",
        "invoice_date",
        "quantity",
        "unit_price",
    )
    date_cols = alias_columns(
        day=to_day("invoice_date"), month=to_month_start("invoice_date")
    )
    dated = drop_nulls(lines, "invoice_date").select(*output_cols, *date_cols)
    return (
        lookup_join(
            lookup_join(dated, campaigns, ["day"], "left"), periods, ["stock_code"]
        )
        .filter(f"NOT exists(periods, p -> {is_effective} AND ({price_matches}))")
        .withColumn("list_price", expr(list_price))
        .selectExpr(
            *output_cols, "list_price", "quantity * (unit_price - list_price) AS excess"
        )
    )


def _prior_year_value(column: str, *by: str) -> Column:
    month_window = Window.partitionBy(*by).orderBy(to_month_index("month"))
    return first(column).over(month_window.rangeBetween(-12, -12))


def compute_price_volume_mix(lines: DataFrame) -> DataFrame:
    """Decompose each month's year-over-year sales change into six components.

    Products sold in both months contribute the price, volume and mix effects, where mix is the
    shift between cheap and expensive products. The others contribute ``new_sales`` and
    ``dropped_sales`` (to be subtracted). ``uncoded_change`` covers lines without a stock code.
    Every month from the dataset's thirteenth to its last has a row, even if it has no sales.
    """
    has_code = isnotnull("stock_code")
    prior_year = {
        f"old_{n}": when(has_code, _prior_year_value(n, "stock_code"))
        for n in ("sales", "units")
    }
    product_months = (
        drop_nulls(lines, "invoice_date")
        .groupBy("stock_code", to_month_start("invoice_date").alias("month"))
        .agg(F.sum("sales").alias("sales"), expr("sum(double(quantity)) AS units"))
        .withColumns(prior_year)
    )
    has_prior_sales = isnotnull("old_sales")
    prior_price = safe_divide("old_sales", "old_units")
    sales_at_prior_mix = total("units", has_prior_sales) * safe_divide(
        F.sum("old_sales"), F.sum("old_units")
    )
    measures = alias_columns(
        sales=F.sum("sales"),
        price_effect=total(
            col("units") * (safe_divide("sales", "units") - prior_price)
        ),
        volume_effect=zeroifnull(sales_at_prior_mix - F.sum("old_sales")),
        mix_effect=zeroifnull(F.sum(col("units") * prior_price) - sales_at_prior_mix),
        new_sales=total("sales", has_code & ~has_prior_sales),
        uncoded_sales=total("sales", ~has_code),
        continued_sales=total("old_sales"),
    )
    prior_coded_sales = _prior_year_value("sales") - _prior_year_value("uncoded_sales")
    yoy_cols = {
        "sales_year_ago": _prior_year_value("sales"),
        "dropped_sales": prior_coded_sales - col("continued_sales"),
        "uncoded_change": col("uncoded_sales") - _prior_year_value("uncoded_sales"),
    }
    monthly = fill_gaps(
        product_months.groupBy("month").agg(*measures), "month"
    ).withColumns(yoy_cols)
    return drop_nulls(monthly, "sales_year_ago").drop(
        "continued_sales", "uncoded_sales"
    )
