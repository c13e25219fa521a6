"""Reports that replay the archived feed through a streaming job and return its stored output.

The archive is replayed in several batches, ordered by send time. The job is stopped after each
batch and resumed from its checkpoint. To consume a live feed, use the streaming jobs directly.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import to_day
from tillbook.plans import sql
from tillbook.plans.common import as_report
from tillbook.sources import replay, tables
from tillbook.sources.scratch import new_scratch_path
from tillbook.streaming.alerts import ChurnAlerts, QuickCancellations
from tillbook.streaming.customers import CustomerTotals
from tillbook.streaming.feed import read_feed
from tillbook.streaming.job import StreamingJob
from tillbook.streaming.kpis import (
    LabelSales,
    MonthlyCards,
    PeriodKpis,
    RollingTopProducts,
)
from tillbook.streaming.lines import FeedLanding, MonthlyLines

DELIVERIES = 3

_MESSAGES = "SELECT DISTINCT * FROM line_feed"
_IS_ON_TIME = "sent_at BETWEEN invoice_date AND invoice_date + INTERVAL 24 HOUR"
_FEED_SALES = f"SELECT *, {sql.SALES} AS sales FROM ({_MESSAGES}) WHERE {sql.IS_CLEAN}"
_KPIS = """sum(sales)::DOUBLE AS sales, count(DISTINCT invoice_no) AS orders,
    sum(sales)::DOUBLE / nullif(count(DISTINCT invoice_no), 0) AS average_order_value"""


def _replay_feed(job: StreamingJob, data_dir: str) -> None:
    inbox_dir = new_scratch_path(job.spark, "inbox")
    for _ in replay.deliver_messages(
        tables.line_feed(job.spark, data_dir), inbox_dir, DELIVERIES
    ):
        job.catch_up(read_feed(job.spark, inbox_dir))


def live_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated messages stored in the clean line table or in quarantine."""
    job = FeedLanding(spark, new_scratch_path(spark, "job"))
    _replay_feed(job, data_dir)
    return as_report(job.result())


LIVE_FEED_LANDING_SQL = f"""
SELECT message_id, {sql.LINE_COLUMNS},
    CASE WHEN customer_id IS NULL THEN 'no_customer'
        WHEN (quantity > 0) IS NOT TRUE THEN 'bad_quantity'
        WHEN (unit_price > 0) IS NOT TRUE THEN 'bad_price' ELSE 'clean' END AS outcome,
    IF(outcome = 'clean', {sql.SALES}, NULL)::DOUBLE AS sales
FROM ({_MESSAGES})"""


def monthly_lines_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the historical data and summarise the stored clean lines by month."""
    job = MonthlyLines(spark, new_scratch_path(spark, "job"))
    job.load_history(tables.invoice_lines(spark, data_dir))
    _replay_feed(job, data_dir)
    return as_report(job.result())


MONTHLY_LINES_MERGE_SQL = f"""
SELECT {sql.MONTH} AS month, count(*) - count(message_id) AS history_lines,
    count(message_id) AS feed_lines, count(DISTINCT invoice_no) AS orders,
    sum(sales)::DOUBLE AS sales
FROM ({sql.CLEAN_LINES} UNION ALL BY NAME {_FEED_SALES}) GROUP BY 1"""


def customer_rfm_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the historical customer table and recompute the labels."""
    job = CustomerTotals(spark, new_scratch_path(spark, "job"))
    job.load_history(tables.invoice_lines(spark, data_dir))
    _replay_feed(job, data_dir)
    return as_report(job.relabel())


CUSTOMER_RFM_UPSERT_SQL = f"""
WITH sold AS ({sql.CLEAN_LINES} UNION ALL BY NAME {_FEED_SALES})
SELECT customer_id, last_purchase, recency, frequency, monetary::DOUBLE AS monetary,
    is_top_20, status
FROM ({sql.customers("sold")})"""


def live_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's last purchase, RFM measures and status from the feed alone."""
    job = CustomerTotals(spark, new_scratch_path(spark, "job"))
    _replay_feed(job, data_dir)
    return as_report(job.result())


LIVE_CUSTOMER_RFM_SQL = f"""
WITH sold AS ({_FEED_SALES})
SELECT customer_id, last_purchase, recency, frequency, monetary::DOUBLE AS monetary, status
FROM ({sql.customers("sold")})"""


def live_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales, orders and average order value for lines sent within a day of billing."""
    job = PeriodKpis(spark, new_scratch_path(spark, "job"))
    _replay_feed(job, data_dir)
    day = to_day("period_start").alias("day")
    return as_report(job.result().select(day, "sales", "orders", "average_order_value"))


LIVE_DAILY_KPIS_SQL = f"""
SELECT {sql.DAY} AS day, {_KPIS} FROM ({_FEED_SALES}) WHERE {_IS_ON_TIME} GROUP BY 1"""


def live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly sales, orders and average order value for intraday monitoring."""
    job = PeriodKpis(spark, new_scratch_path(spark, "job"), period_hours=1)
    _replay_feed(job, data_dir)
    return as_report(job.result())


LIVE_KPIS_SQL = f"""
SELECT date_trunc('hour', invoice_date) AS period_start, {_KPIS}
FROM ({_FEED_SALES}) WHERE {_IS_ON_TIME} GROUP BY 1"""


def live_monthly_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPI cards, with past months updated for late-arriving lines."""
    job = MonthlyCards(spark, new_scratch_path(spark, "job"))
    _replay_feed(job, data_dir)
    return as_report(job.result())


LIVE_MONTHLY_CARDS_SQL = f"""
WITH months AS (
    SELECT {sql.MONTH} AS month, sum(sales) AS amount, {_KPIS}
    FROM ({_FEED_SALES}) WHERE invoice_date IS NOT NULL GROUP BY 1)
SELECT m.* EXCLUDE (amount), (m.amount - previous.amount) / previous.amount * 100 AS growth_pct
FROM months m LEFT JOIN months previous ON previous.month + INTERVAL 1 MONTH = m.month"""


def live_label_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's daily revenue, grouped by customer labels from the historical data."""
    job = LabelSales(spark, new_scratch_path(spark, "job"))
    job.load_history(tables.invoice_lines(spark, data_dir))
    _replay_feed(job, data_dir)
    return as_report(job.result())


LIVE_LABEL_SALES_SQL = f"""{sql.WITH_CUSTOMERS}
SELECT {sql.DAY} AS day, coalesce(is_top_20, 'New') AS is_top_20, coalesce(status, 'New') AS status,
    count(*) AS lines, sum(sales)::DOUBLE AS sales
FROM ({_FEED_SALES}) LEFT JOIN customers USING (customer_id)
WHERE invoice_date IS NOT NULL GROUP BY 1, 2, 3"""


def live_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by sales in each seven-day sliding window of the feed."""
    job = RollingTopProducts(spark, new_scratch_path(spark, "job"))
    _replay_feed(job, data_dir)
    return as_report(job.result())


LIVE_TOP_PRODUCTS_SQL = f"""
WITH windows AS (
    SELECT {sql.DAY} + unnest(range(7))::INT AS last_day, stock_code, sales
    FROM ({_FEED_SALES}) WHERE {_IS_ON_TIME} AND stock_code IS NOT NULL)
SELECT last_day,
    (row_number() OVER (PARTITION BY last_day ORDER BY sum(sales) DESC, stock_code))::INT AS rank,
    stock_code, sum(sales)::DOUBLE AS sales
FROM windows GROUP BY last_day, stock_code QUALIFY rank <= 10"""


def live_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn (180 days inactive) and reactivation alerts since the historical data ended."""
    job = ChurnAlerts(spark, new_scratch_path(spark, "job"))
    job.load_history(tables.invoice_lines(spark, data_dir))
    _replay_feed(job, data_dir)
    job.close()
    return job.result()


LIVE_CHURN_ALERTS_SQL = f"""
WITH purchases AS (
    SELECT customer_id, invoice_date AS bought FROM ({sql.DATED_CLEAN_LINES})
    UNION SELECT customer_id, invoice_date FROM ({_FEED_SALES}) WHERE {_IS_ON_TIME}),
silences AS (
    SELECT *, lead(bought) OVER (PARTITION BY customer_id ORDER BY bought) AS following
    FROM purchases QUALIFY following IS NULL OR following > bought + INTERVAL 180 DAY),
alerts AS (
    SELECT customer_id, unnest(['churned', 'returned']) AS alert,
        unnest([bought + INTERVAL 180 DAY, following]) AS alert_time, bought AS silent_since
    FROM silences)
SELECT * FROM alerts
WHERE alert_time <= (SELECT max(bought) FROM purchases)
    AND (alert_time > (SELECT max(invoice_date) FROM ({sql.CLEAN_LINES}))) IS NOT FALSE"""


def live_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales in the feed that were cancelled or returned within 24 hours."""
    job = QuickCancellations(spark, new_scratch_path(spark, "job"))
    _replay_feed(job, data_dir)
    return as_report(job.result())


LIVE_QUICK_CANCELLATIONS_SQL = f"""
WITH timely AS ({_MESSAGES} WHERE {_IS_ON_TIME})
SELECT s.message_id AS sale_id, c.message_id AS cancel_id, customer_id, stock_code,
    (s.unit_price::DECIMAL(38, 4) * least(s.quantity, -(c.quantity::HUGEINT)))::DOUBLE
        AS cancelled_sales
FROM timely s JOIN timely c USING (customer_id, stock_code)
WHERE s.quantity > 0 AND s.unit_price > 0 AND c.quantity < 0
    AND c.invoice_date BETWEEN s.invoice_date AND s.invoice_date + INTERVAL 24 HOUR"""
