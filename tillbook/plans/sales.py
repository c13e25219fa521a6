"""Reports on overall sales."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.dashboard import export_filter_cube
from tillbook.operators import orders, prices, returns, sales
from tillbook.plans import sql
from tillbook.plans.common import as_report, resolve_output_dir, load_clean_lines
from tillbook.sources import tables


def total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue."""
    return as_report(
        sales.compute_sales_kpis(load_clean_lines(spark, data_dir)).select("sales")
    )


TOTAL_SALES_SQL = (
    f"SELECT coalesce(sum(sales), 0)::DOUBLE AS sales FROM ({sql.CLEAN_LINES})"
)


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct invoices."""
    return sales.compute_sales_kpis(load_clean_lines(spark, data_dir)).select("orders")


TOTAL_ORDERS_SQL = (
    f"SELECT count(DISTINCT invoice_no) AS orders FROM ({sql.CLEAN_LINES})"
)


def overall_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average order value across all orders, not the mean of per-customer averages."""
    return sales.compute_sales_kpis(load_clean_lines(spark, data_dir)).select(
        "average_order_value"
    )


OVERALL_AOV_SQL = f"""
SELECT sum(sales)::DOUBLE / nullif(count(DISTINCT invoice_no), 0) AS average_order_value
FROM ({sql.CLEAN_LINES})"""


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, omitting months with no sales."""
    return as_report(sales.aggregate_monthly_sales(load_clean_lines(spark, data_dir)))


MONTHLY_SALES_SQL = f"""
SELECT {sql.MONTH} AS month, sum(sales)::DOUBLE AS sales FROM ({sql.DATED_CLEAN_LINES}) GROUP BY 1"""


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, orders and average order value, with growth rate and direction."""
    return as_report(sales.compute_monthly_growth(load_clean_lines(spark, data_dir)))


MONTHLY_SALES_GROWTH_SQL = f"""
WITH sold AS (SELECT *, {sql.MONTH} AS month FROM ({sql.DATED_CLEAN_LINES})),
months AS (
    SELECT month, coalesce(sum(sales), 0) AS amount, count(DISTINCT invoice_no) AS orders,
        lag(amount) OVER (ORDER BY month) AS previous
    FROM (SELECT {sql.calendar("min(month)", "max(month)", "MONTH")} AS month FROM sold)
    LEFT JOIN sold USING (month) GROUP BY month)
SELECT month, amount::DOUBLE AS sales, orders, sales / nullif(orders, 0) AS average_order_value,
    (amount - previous) / nullif(previous, 0) * 100 AS growth_pct,
    ['down', 'flat', 'up'][2 + sign(amount - previous)] AS direction
FROM months"""


def sales_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month revenue growth only, which avoids counting orders."""
    return as_report(
        sales.with_monthly_growth(
            sales.aggregate_monthly_sales(load_clean_lines(spark, data_dir))
        )
    )


SALES_MOM_GROWTH_SQL = f"""
SELECT month, sales, growth_pct, direction FROM ({MONTHLY_SALES_GROWTH_SQL})"""


def quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by quarter, with share of annual revenue and year-over-year growth."""
    return as_report(sales.quarterly_sales(load_clean_lines(spark, data_dir)))


QUARTERLY_SALES_SQL = f"""
WITH quarters AS (
    SELECT date_trunc('quarter', invoice_date)::DATE AS quarter, sum(sales) AS amount
    FROM ({sql.DATED_CLEAN_LINES}) GROUP BY 1)
SELECT q.quarter, q.amount::DOUBLE AS sales,
    q.amount / sum(q.amount) OVER (PARTITION BY year(q.quarter)) * 100 AS year_share_pct,
    (q.amount - earlier.amount) / earlier.amount * 100 AS yearly_growth_pct
FROM quarters q LEFT JOIN quarters earlier ON earlier.quarter + INTERVAL 1 YEAR = q.quarter"""


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with a 7-day moving average, month-to-date total and prior-year value.

    The prior-year value uses a 364-day lag so that it falls on the same weekday.
    """
    return as_report(sales.compute_daily_trend(load_clean_lines(spark, data_dir)))


DAILY_SALES_TREND_SQL = f"""
WITH sold AS (SELECT *, {sql.DAY} AS day FROM ({sql.DATED_CLEAN_LINES})),
days AS (
    SELECT day, coalesce(sum(sales), 0) AS amount
    FROM (SELECT {sql.calendar("min(day)", "max(day)", "DAY")} AS day FROM sold)
    LEFT JOIN sold USING (day) GROUP BY day)
SELECT day, amount::DOUBLE AS sales,
    (sum(amount) OVER week)::DOUBLE / count(*) OVER week AS average_7d,
    (sum(amount) OVER (PARTITION BY date_trunc('month', day) ORDER BY day))::DOUBLE
        AS month_to_date,
    (lag(amount, 364) OVER (ORDER BY day))::DOUBLE AS sales_year_ago
FROM days WINDOW week AS (ORDER BY day ROWS 6 PRECEDING)"""


def price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's year-over-year revenue change by price, volume, mix and assortment."""
    return as_report(prices.compute_price_volume_mix(load_clean_lines(spark, data_dir)))


PRICE_VOLUME_MIX_SQL = f"""
WITH sold AS (
    SELECT stock_code, {sql.MONTH} AS month, sum(sales) AS amount, sum(quantity)::DOUBLE AS units,
        amount::DOUBLE / units AS price
    FROM ({sql.DATED_CLEAN_LINES}) GROUP BY 1, 2),
months AS (
    SELECT {sql.calendar("min(month) + INTERVAL 1 YEAR", "max(month)", "MONTH")} AS month
    FROM sold),
paired AS (
    SELECT month, now.amount, now.units, now.price, old.amount AS old_amount,
        old.units AS old_units, old.price AS old_price, now.units + old.units IS NOT NULL AS kept,
        stock_code IS NOT NULL AS coded
    FROM sold now
    FULL JOIN (SELECT * REPLACE ((month + INTERVAL 1 YEAR)::DATE AS month) FROM sold) old
        USING (stock_code, month))
SELECT month, coalesce(sum(amount), 0)::DOUBLE AS sales,
    coalesce(sum(units * (price - old_price)), 0) AS price_effect,
    coalesce(sum(units - old_units) / sum(old_units) FILTER (kept)
        * sum(old_amount) FILTER (kept), 0) AS volume_effect,
    coalesce(sum((units - old_units) * old_price), 0) - volume_effect AS mix_effect,
    coalesce(sum(amount) FILTER (coded AND NOT kept), 0)::DOUBLE AS new_sales,
    coalesce(sum(old_amount), 0)::DOUBLE AS sales_year_ago,
    coalesce(sum(old_amount) FILTER (coded AND NOT kept), 0)::DOUBLE AS dropped_sales,
    sum(IF(coded, 0, coalesce(amount, 0) - coalesce(old_amount, 0)))::DOUBLE AS uncoded_change
FROM months LEFT JOIN paired USING (month) GROUP BY month"""


def restated_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate monthly sales net of refunds, attributing each refund to the original sale's month."""
    return as_report(returns.restate_sales(tables.invoice_lines(spark, data_dir)))


RESTATED_MONTHLY_SALES_SQL = f"""
WITH sold AS ({sql.DATED_CLEAN_LINES}),
refunds AS (
    SELECT r.invoice_date AS booked_at, coalesce(p.invoice_date, booked_at) AS caused_at, amount
    FROM (
        SELECT *, -({sql.SALES}) AS amount FROM invoice_lines WHERE quantity <= 0
            AND unit_price > 0 AND customer_id IS NOT NULL AND invoice_date IS NOT NULL) r
    ASOF LEFT JOIN sold p ON r.customer_id = p.customer_id AND r.stock_code = p.stock_code
        AND r.invoice_date >= p.invoice_date),
ledger AS (
    SELECT invoice_date, sales, 0 AS booked, 0 AS caused FROM sold
    UNION ALL SELECT booked_at, 0, amount, 0 FROM refunds
    UNION ALL SELECT caused_at, 0, 0, amount FROM refunds)
SELECT {sql.MONTH} AS month, sum(sales)::DOUBLE AS gross_sales,
    sum(booked)::DOUBLE AS refunds_booked, sum(caused)::DOUBLE AS refunds_caused,
    sum(sales - caused)::DOUBLE AS net_sales
FROM ledger GROUP BY 1"""


def order_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order value percentiles for each month."""
    return as_report(
        orders.compute_value_percentiles(load_clean_lines(spark, data_dir))
    )


ORDER_VALUE_DISTRIBUTION_SQL = f"""
WITH invoices AS (
    SELECT min({sql.MONTH}) AS month, sum(sales) AS amount
    FROM ({sql.DATED_CLEAN_LINES}) WHERE invoice_no IS NOT NULL GROUP BY invoice_no)
SELECT month, count(*) AS orders, sum(amount)::DOUBLE / count(*) AS mean,
    {", ".join(f"{sql.percentile_x100('amount', p)}::DOUBLE / 100 AS p{p}" for p in (25, 50, 75, 99))},
    max(amount)::DOUBLE AS maximum
FROM invoices GROUP BY month"""


def dashboard_filter_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and return a cube of sales, orders, customers and AOV over the dashboard's filters."""
    lines = load_clean_lines(spark, data_dir)
    return as_report(export_filter_cube(lines, resolve_output_dir(spark, output_dir)))


DASHBOARD_FILTER_CUBE_SQL = f"""{sql.WITH_CUSTOMERS}
SELECT coalesce(nullif(concat_ws(',',
        IF(grouping(month) = 0, 'month', NULL), IF(grouping(country) = 0, 'country', NULL),
        IF(grouping(is_top_20) = 0, 'is_top_20', NULL), IF(grouping(status) = 0, 'status', NULL)
    ), ''), 'total') AS grouped_by,
    month, country, is_top_20, status, sum(sales)::DOUBLE AS sales,
    count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers,
    sum(sales)::DOUBLE / nullif(count(DISTINCT invoice_no), 0) AS average_order_value
FROM (SELECT *, {sql.MONTH} AS month FROM sold) JOIN customers USING (customer_id)
GROUP BY CUBE (month, country, is_top_20, status) HAVING count(*) > 0"""
