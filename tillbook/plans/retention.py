"""Customer retention and churn reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.history import store_status_history
from tillbook.operators import retention
from tillbook.plans import sql
from tillbook.plans.common import as_report, resolve_output_dir, load_clean_lines

_WITH_TIMES = f"""
WITH times AS (
    SELECT customer_id, invoice_date AS bought, lag(bought) OVER own AS previous,
        lead(bought) OVER own AS following, max(bought) OVER () AS latest
    FROM (SELECT DISTINCT customer_id, invoice_date FROM ({sql.DATED_CLEAN_LINES}))
    WINDOW own AS (PARTITION BY customer_id ORDER BY invoice_date))"""

_WITH_DAYS = f"""
WITH days AS (
    SELECT customer_id, day, lag(day) OVER own AS previous, lead(day) OVER own AS following,
        max(day) OVER () AS latest
    FROM (SELECT DISTINCT customer_id, {sql.DAY} AS day FROM ({sql.DATED_CLEAN_LINES}))
    WINDOW own AS (PARTITION BY customer_id ORDER BY day))"""

_WITH_MONTHS = f"""
WITH bought AS (
    SELECT customer_id, {sql.MONTH} AS month, sum(sales) AS amount FROM ({sql.DATED_CLEAN_LINES}) GROUP BY ALL),
lives AS (
    SELECT customer_id, min(month) AS cohort,
        {sql.calendar("min(month)", "(SELECT max(month) FROM bought)", "MONTH")} AS month
    FROM bought GROUP BY customer_id),
months AS (
    SELECT customer_id, cohort, month, coalesce(amount, 0) AS spent,
        lag(spent, 1, 0) OVER (PARTITION BY customer_id ORDER BY month) AS previous
    FROM lives LEFT JOIN bought USING (customer_id, month))"""


def customer_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return each customer's active and churned periods for point-in-time lookups."""
    return store_status_history(
        load_clean_lines(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


CUSTOMER_STATUS_HISTORY_SQL = f"""{_WITH_TIMES},
changes AS (
    SELECT customer_id, bought AS valid_from, 'Active' AS status FROM times
    WHERE previous IS NULL OR bought > previous + INTERVAL 180 DAY
    UNION ALL
    SELECT customer_id, bought + INTERVAL 180 DAY AS lapse, 'Churned' FROM times
    WHERE lapse <= latest AND (following IS NULL OR following > lapse))
SELECT customer_id, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to, status
FROM changes"""


def daily_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily churn rate, with counts of new, churned and reactivated customers."""
    return retention.compute_daily_churn(load_clean_lines(spark, data_dir))


DAILY_CHURN_TREND_SQL = f"""{_WITH_DAYS},
lives AS (
    SELECT customer_id, day AS last_day, previous,
        {sql.calendar("day", "coalesce(following - 1, latest)", "DAY")} AS today
    FROM days),
states AS (
    SELECT today, previous IS NULL AND today = last_day AS is_new, today - last_day >= 180 AS gone,
        lag(gone) OVER (PARTITION BY customer_id ORDER BY today) AS was_gone
    FROM lives)
SELECT today AS day, count(*) AS customers, count(*) FILTER (is_new) AS new_customers,
    count(*) FILTER (gone) AS churned, count(*) FILTER (gone AND NOT was_gone) AS newly_churned,
    count(*) FILTER (was_gone AND NOT gone) AS won_back, churned / customers * 100 AS churn_rate
FROM states GROUP BY today"""


def churn_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the churn rule at inactivity thresholds from 30 to 360 days."""
    return retention.sweep_churn_thresholds(load_clean_lines(spark, data_dir))


CHURN_THRESHOLD_SWEEP_SQL = f"""{_WITH_TIMES}
SELECT days::INT AS limit_days,
    count(*) FILTER (following IS NULL AND bought + to_days(days) <= latest) AS churned,
    churned / nullif(count(DISTINCT customer_id), 0) * 100 AS churn_rate,
    count(*) FILTER (bought + to_days(days) <= following) AS comebacks,
    comebacks / nullif(comebacks + churned, 0) * 100 AS comeback_pct
FROM generate_series(30, 360, 30) AS limits(days) LEFT JOIN times ON true GROUP BY days"""


def purchase_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase cadence per repeat customer and flag those overdue but not yet churned."""
    return retention.purchase_rhythm(load_clean_lines(spark, data_dir))


PURCHASE_RHYTHM_SQL = f"""{_WITH_DAYS}
SELECT customer_id, count(*) AS purchase_days, median(day - previous)::DOUBLE AS median_gap,
    max(day - previous)::INT AS longest_gap, min(latest - day)::INT AS silent_days,
    silent_days > longest_gap AND silent_days < 180 AS overdue
FROM days GROUP BY customer_id HAVING count(*) > 1"""


def reorder_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's recurring purchases that are due for reorder, for reminder emails."""
    return retention.reorder_reminders(load_clean_lines(spark, data_dir))


REORDER_REMINDERS_SQL = f"""
WITH sold AS (SELECT *, {sql.DAY} AS day, max({sql.DAY}) OVER () AS today FROM ({sql.DATED_CLEAN_LINES}))
SELECT customer_id, stock_code, count(DISTINCT day) AS purchases, max(day) AS last_bought,
    ceil((max(day) - min(day)) / nullif(purchases - 1, 0))::INT AS usual_gap,
    last_bought + usual_gap AS due_on
FROM sold WHERE stock_code IS NOT NULL GROUP BY customer_id, stock_code, today
HAVING purchases >= 3 AND due_on BETWEEN today - usual_gap AND today + 14"""


def repeat_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier curve of time to second purchase for each quarterly cohort."""
    return retention.repeat_purchase_survival(load_clean_lines(spark, data_dir))


REPEAT_PURCHASE_SURVIVAL_SQL = f"""{_WITH_DAYS},
waits AS (
    SELECT date_trunc('quarter', day)::DATE AS cohort, following IS NOT NULL AS repeated,
        (coalesce(following, latest) - day)::INT AS wait_days
    FROM days WHERE previous IS NULL),
steps AS (
    SELECT cohort, wait_days, (
        SELECT count(*) FROM waits o WHERE o.cohort = w.cohort AND o.wait_days >= w.wait_days
    ) AS at_risk, count(*) AS repeats
    FROM waits w WHERE repeated GROUP BY cohort, wait_days)
SELECT *,
    product(1 - repeats / at_risk) OVER (PARTITION BY cohort ORDER BY wait_days) AS still_waiting
FROM steps"""


def cohort_retention_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and lifetime value for each first-purchase cohort."""
    return as_report(retention.compute_cohort_value(load_clean_lines(spark, data_dir)))


COHORT_RETENTION_VALUE_SQL = f"""{_WITH_MONTHS}
SELECT cohort, date_diff('month', cohort, month)::INT AS age_months, count(*) AS cohort_size,
    count(*) FILTER (spent > 0) AS buyers, sum(spent)::DOUBLE AS sales,
    buyers / cohort_size * 100 AS retention_pct,
    (sum(sum(spent)) OVER (PARTITION BY cohort ORDER BY month))::DOUBLE / cohort_size
        AS lifetime_value
FROM months GROUP BY cohort, month"""


def customer_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue change into new, returning, expansion, contraction and lost sales."""
    return as_report(retention.build_sales_bridge(load_clean_lines(spark, data_dir)))


CUSTOMER_SALES_BRIDGE_SQL = f"""{_WITH_MONTHS}
SELECT month, sum(spent)::DOUBLE AS sales, sum(IF(month = cohort, spent, 0))::DOUBLE AS new_sales,
    sum(IF(month > cohort AND previous = 0, spent, 0))::DOUBLE AS returning_sales,
    sum(IF(previous > 0 AND spent > previous, spent - previous, 0))::DOUBLE AS growth,
    sum(IF(spent > 0 AND previous > spent, previous - spent, 0))::DOUBLE AS decline,
    sum(IF(spent = 0, previous, 0))::DOUBLE AS lost_sales
FROM months GROUP BY month"""


def entry_product_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer repeat rate, churn rate and lifetime value by first-purchase product."""
    return retention.entry_product_retention(load_clean_lines(spark, data_dir))


ENTRY_PRODUCT_RETENTION_SQL = f"""{sql.WITH_DATED_CUSTOMERS},
entries AS (
    SELECT DISTINCT customer_id, stock_code, {sql.DAY} AS day FROM sold
    QUALIFY day = min(day) OVER (PARTITION BY customer_id) AND stock_code IS NOT NULL)
SELECT stock_code, count(*) AS customers, avg((last_purchase::DATE > day)::INT) * 100 AS repeat_pct,
    avg(is_churned) * 100 AS churn_rate, sum(monetary)::DOUBLE / count(*) AS mean_lifetime_value
FROM entries JOIN customers USING (customer_id) GROUP BY stock_code"""
