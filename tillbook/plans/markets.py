"""Reports by country."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import markets, retention, trimming
from tillbook.operators.cleaning import drop_nulls
from tillbook.plans import sql
from tillbook.plans.common import as_report, load_clean_lines

_PLACED = f"{sql.DATED_CLEAN_LINES} AND country IS NOT NULL"
_WITH_MARKET_DAYS = f"""
WITH sold AS (SELECT *, {sql.DAY} AS day FROM ({_PLACED})),
grid AS (
    SELECT country, {sql.calendar("min(day)", "(SELECT max(day) FROM sold)", "DAY")} AS day
    FROM sold GROUP BY country)"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by revenue."""
    return as_report(markets.top_countries(load_clean_lines(spark, data_dir)))


TOP_COUNTRIES_SQL = f"""
WITH sold AS ({sql.CLEAN_LINES})
SELECT (row_number() OVER (ORDER BY sum(sales) DESC, country))::INT AS rank, country,
    sum(sales)::DOUBLE AS sales, sum(sales) / (SELECT sum(sales) FROM sold) * 100 AS share_pct
FROM sold WHERE country IS NOT NULL GROUP BY country QUALIFY rank <= 10"""


def market_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, month-over-month growth and rank per country and month."""
    return as_report(markets.compute_monthly_growth(load_clean_lines(spark, data_dir)))


MARKET_MONTHLY_GROWTH_SQL = f"""
WITH sold AS (SELECT *, {sql.MONTH} AS month, max({sql.MONTH}) OVER () AS latest FROM ({_PLACED})),
grid AS (
    SELECT country, {sql.calendar("min(month)", "max(latest)", "MONTH")} AS month
    FROM sold GROUP BY country),
months AS (
    SELECT country, month, coalesce(sum(sales), 0) AS amount,
        lag(amount) OVER (PARTITION BY country ORDER BY month) AS previous
    FROM grid LEFT JOIN sold USING (country, month) GROUP BY country, month)
SELECT country, month, amount::DOUBLE AS sales,
    (amount - previous) / nullif(previous, 0) * 100 AS growth_pct,
    (rank() OVER (PARTITION BY month ORDER BY amount DESC))::INT AS rank
FROM months"""


def top_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue per country and segment (high-value or standard)."""
    return as_report(markets.top_products(load_clean_lines(spark, data_dir)))


TOP_PRODUCTS_PER_MARKET_SQL = f"""{sql.WITH_CUSTOMERS}
SELECT country, is_top_20,
    (row_number() OVER (PARTITION BY country, is_top_20 ORDER BY sum(sales) DESC, stock_code))::INT
        AS rank,
    stock_code, sum(sales)::DOUBLE AS sales, count(DISTINCT customer_id) AS buyers
FROM sold JOIN customers USING (customer_id)
WHERE country IS NOT NULL AND stock_code IS NOT NULL
GROUP BY country, is_top_20, stock_code QUALIFY rank <= 10"""


def market_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer RFM scores within each country, so small markets get their own top 20%."""
    return as_report(
        markets.score_customers_by_country(load_clean_lines(spark, data_dir))
    )


MARKET_RFM_SCORES_SQL = f"""
WITH sold AS ({_PLACED})
SELECT part AS country, customer_id, recency, frequency, monetary::DOUBLE AS monetary,
    r_score, f_score, m_score, is_top_20
FROM ({sql.customers("sold", "country")})"""


def churn_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and churned customers' revenue by primary market and value segment."""
    return as_report(markets.compute_churn_by_market(load_clean_lines(spark, data_dir)))


CHURN_BY_MARKET_SQL = f"""{sql.WITH_CUSTOMERS},
homes AS (
    SELECT customer_id, country AS market FROM sold WHERE country IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(sales) DESC, country) = 1)
SELECT market, is_top_20, count(*) AS customers, sum(is_churned)::BIGINT AS churned,
    avg(is_churned) * 100 AS churn_rate, sum(is_churned * monetary)::DOUBLE AS churned_sales
FROM customers LEFT JOIN homes USING (customer_id) GROUP BY market, is_top_20"""


def market_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index per country and month of the year."""
    return markets.compute_seasonality(load_clean_lines(spark, data_dir))


MARKET_SEASONALITY_SQL = f"""
WITH sold AS (SELECT country, {sql.DAY} AS day, sum(sales) AS sales FROM ({_PLACED}) GROUP BY 1, 2),
grid AS (
    SELECT country,
        {sql.calendar("(SELECT min(day) FROM sold)", "(SELECT max(day) FROM sold)", "DAY")} AS day
    FROM (SELECT DISTINCT country FROM sold)),
months AS (
    SELECT country, month(day)::INT AS month_of_year, count(*)::INT AS days,
        coalesce(sum(sales), 0) AS amount
    FROM grid LEFT JOIN sold USING (country, day) GROUP BY 1, 2)
SELECT country, month_of_year, days, amount::DOUBLE / days AS daily_sales,
    daily_sales / (sum(amount) OVER market / sum(days) OVER market) AS season_index
FROM months WINDOW market AS (PARTITION BY country)"""


def trimmed_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's mean order value before and after iterative outlier removal."""
    return trimming.compute_trimmed_order_value(load_clean_lines(spark, data_dir))


TRIMMED_ORDER_VALUE_SQL = f"""
WITH RECURSIVE kept AS (
    SELECT country, sum(sales) AS amount, 0 AS rounds FROM ({sql.CLEAN_LINES})
    WHERE country IS NOT NULL AND invoice_no IS NOT NULL GROUP BY country, invoice_no
    UNION ALL
    SELECT country, amount, rounds + 1 FROM (
        SELECT *, 200 * amount BETWEEN 5 * q1 - 3 * q3 AND 5 * q3 - 3 * q1 AS inside
        FROM kept JOIN (
            SELECT country, {sql.percentile_x100("amount", 25)} AS q1, {sql.percentile_x100("amount", 75)} AS q3
            FROM kept GROUP BY country) USING (country))
    QUALIFY inside AND NOT bool_and(inside) OVER (PARTITION BY country)),
stages AS (
    SELECT country, rounds, count(*) AS n, sum(amount)::DOUBLE / count(*) AS mean
    FROM kept GROUP BY ALL)
SELECT country, max(n) AS orders, arg_min(mean, rounds) AS mean_value, min(n) AS kept_orders,
    arg_max(mean, rounds) AS trimmed_value, max(rounds) AS rounds
FROM stages GROUP BY country"""


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers per country and day over rolling 7-, 30- and 90-day windows."""
    return retention.count_rolling_buyers(
        drop_nulls(load_clean_lines(spark, data_dir), "country"), ["country"]
    )


ROLLING_ACTIVE_CUSTOMERS_SQL = f"""{_WITH_MARKET_DAYS}
SELECT g.country, g.day, count(DISTINCT customer_id) FILTER (g.day - s.day < 7) AS buyers_7d,
    count(DISTINCT customer_id) FILTER (g.day - s.day < 30) AS buyers_30d,
    count(DISTINCT customer_id) AS buyers_90d
FROM grid g LEFT JOIN (SELECT DISTINCT country, day, customer_id FROM sold) s
    ON s.country = g.country AND s.day BETWEEN g.day - 89 AND g.day
GROUP BY 1, 2"""


def unusual_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in each country's daily order count, such as outages and demand spikes."""
    return markets.detect_order_anomalies(load_clean_lines(spark, data_dir))


UNUSUAL_ORDER_DAYS_SQL = f"""{_WITH_MARKET_DAYS},
days AS (
    SELECT country, day, count(DISTINCT invoice_no) AS orders
    FROM grid LEFT JOIN sold USING (country, day) GROUP BY ALL)
SELECT d.country, d.day, d.orders, median(e.orders)::BIGINT AS usual,
    (d.orders - usual) / greatest(1.4826 * mad(e.orders::DOUBLE), sqrt(usual + 1)) AS score
FROM (SELECT *, day - 7 * unnest(range(1, 8))::INT AS earlier FROM days) d
JOIN days e ON e.country = d.country AND e.day = d.earlier
GROUP BY 1, 2, 3 HAVING count(*) = 7 AND abs(score) >= 4"""
