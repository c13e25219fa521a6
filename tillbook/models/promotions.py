"""Estimate how much of each year's Q4 sales uplift is attributable to promotions.

Invoice lines have no promotion flag, so campaigns are inferred from prices. A line is discounted
when its price is clearly below the product's most common price from January to September. Campaign
days are Q4 days with an unusually high share of discounted lines, and a product counts as promoted
if most of its lines on those days were discounted.

The effect is a difference-in-differences estimate. It assumes that, without the campaign, promoted
products would have grown from their January-to-September sales by the same factor as unpromoted
products, which share the same seasonality and trend. Halo and cannibalisation effects on unpromoted
products are therefore not captured, and the standard error treats products as independent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    quarter,
    try_divide,
    when,
    year,
    zeroifnull,
)

from tillbook.functions.dates import to_day
from tillbook.functions.measures import max_by_weight, percent, total
from tillbook.operators.cleaning import drop_nulls
from tillbook.operators.joins import lookup_join
from tillbook.operators.periods import fill_gaps
from tillbook.sources.scratch import materialize

# A line is discounted if its unit price is at most this fraction of the regular price.
DISCOUNT_PRICE_RATIO = 0.95
# On a campaign day, the share of discounted lines exceeds the baseline by more than this margin.
CAMPAIGN_EXCESS_THRESHOLD = 0.15


def promotion_effect(lines: DataFrame) -> DataFrame:
    """Decompose the Q4 uplift for each year that has sales both before and during Q4.

    ``surge`` is Q4 sales in excess of the January-to-September daily run rate. It is the sum
    of ``growth_effect`` (the extrapolated trend of those months), ``promotion_effect`` and
    ``season_effect`` (the residual). The promotion effect is null unless the year has both
    promoted and unpromoted products to compare.
    """
    sales_by_price = _aggregate_sales_by_price(lines)
    calendar = _build_campaign_calendar(sales_by_price)
    promotion = zeroifnull("promotion_effect")
    return (
        _compute_q4_uplift(calendar)
        .join(_estimate_diff_in_diff(sales_by_price, calendar), "year", "left")
        .withColumn("season_effect", expr("surge - growth_effect") - promotion)
        .withColumn("promotion_share_pct", percent("promotion_effect", "surge"))
    )


def _aggregate_sales_by_price(lines: DataFrame) -> DataFrame:
    """Aggregate ``lines``, ``discounted`` lines and ``sales`` by product, day and price."""
    daily_sales = materialize(
        drop_nulls(lines, "stock_code", "invoice_date")
        .groupBy("stock_code", to_day("invoice_date").alias("day"), "unit_price")
        .agg(count("*").alias("lines"), F.sum("sales").alias("sales"))
    ).withColumns({"year": year("day"), "in_q4": quarter("day") == 4})
    regular_prices = materialize(
        daily_sales.filter("NOT in_q4")
        .groupBy("stock_code", "year", "unit_price")
        .agg(F.sum("lines").alias("lines"))
        .groupBy("stock_code", "year")
        .agg(max_by_weight("unit_price", "lines").alias("regular_price"))
    )
    discounted_lines = expr(
        f"IF(unit_price <= {DISCOUNT_PRICE_RATIO} * regular_price, lines, 0)"
    )
    sales_by_price = lookup_join(
        daily_sales, regular_prices, ["stock_code", "year"], "left"
    )
    return sales_by_price.withColumn("discounted", discounted_lines)


def _build_campaign_calendar(sales_by_price: DataFrame) -> DataFrame:
    """Return daily ``sales`` with a ``campaign`` flag. Isolated discount days are not flagged."""
    daily_totals = sales_by_price.groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("lines", "discounted", "sales")]
    )
    year_window = Window.partitionBy("year")
    week_window = year_window.orderBy("day").rowsBetween(-3, 3)
    is_pre_q4 = expr("NOT in_q4")
    baseline_share = try_divide(
        *[
            F.sum(when(is_pre_q4, col(c))).over(year_window)
            for c in ("discounted", "lines")
        ]
    )
    return materialize(
        fill_gaps(daily_totals, "day")
        .withColumns({"year": year("day"), "in_q4": quarter("day") == 4})
        .withColumn(
            "cheap",
            try_divide("discounted", "lines")
            > baseline_share + CAMPAIGN_EXCESS_THRESHOLD,
        )
        .withColumn(
            "campaign",
            expr("in_q4 AND cheap") & (count_if("cheap").over(week_window) >= 3),
        )
    )


def _compute_q4_uplift(calendar: DataFrame) -> DataFrame:
    pre_q4_sales = "IF(in_q4, NULL, double(sales))"
    day_of_year = "dayofyear(day)"
    mean_day_offset = (
        f"avg(IF(in_q4, {day_of_year}, NULL)) - avg(IF(in_q4, NULL, {day_of_year}))"
    )
    q4_sales = total("sales", where=col("in_q4"))
    yearly_stats = calendar.groupBy("year").agg(
        expr("min(IF(campaign, day, NULL)) AS campaign_start"),
        expr("max(IF(campaign, day, NULL)) AS campaign_end"),
        q4_sales.alias("q4_sales"),
        (q4_sales - expr(f"avg({pre_q4_sales}) * count_if(in_q4)")).alias("surge"),
        expr(
            f"nvl(regr_slope({pre_q4_sales}, {day_of_year}), 0) * ({mean_day_offset}) * count_if(in_q4)"
        ).alias("growth_effect"),
        expr(f"sum({pre_q4_sales}) AS earlier_sales"),
    )
    return yearly_stats.filter("q4_sales > 0 AND earlier_sales > 0").drop(
        "earlier_sales"
    )


def _estimate_diff_in_diff(sales_by_price: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each year's promoted product count, promotion effect and its standard error."""
    is_campaign = col("campaign")
    product_sales = (
        lookup_join(sales_by_price, calendar.select("day", "campaign"), ["day"])
        .groupBy("year", "stock_code")
        .agg(
            total("sales", where=expr("NOT in_q4")).cast("double").alias("before"),
            total("sales", where=is_campaign).cast("double").alias("during"),
            (2 * total("discounted", is_campaign) > total("lines", is_campaign)).alias(
                "promoted"
            ),
        )
        .filter("before > 0 AND during > 0")
    )
    sales_ratio = "sum(during) / sum(before)"
    squared_residuals = (
        f"sum(during * during) - 2 * {sales_ratio} * sum(during * before)"
        f" + pow({sales_ratio}, 2) * sum(before * before)"
    )
    group_stats = product_sales.groupBy("year", "promoted").agg(
        count("*").alias("products"),
        F.sum("before").alias("base"),
        expr(f"{sales_ratio} AS rise"),
        expr(
            f"greatest({squared_residuals}, 0) / pow(sum(before), 2) AS rise_variance"
        ),
    )
    promoted_baseline = "IF(count(*) = 2, max(IF(promoted, base, NULL)), NULL)"
    return group_stats.groupBy("year").agg(
        total("products", where=col("promoted")).alias("promoted_products"),
        expr(
            f"{promoted_baseline} * sum(IF(promoted, rise, -rise)) AS promotion_effect"
        ),
        expr(f"{promoted_baseline} * sqrt(sum(rise_variance)) AS standard_error"),
    )
