"""Product reports and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import baskets, prices, products, profiling, returns
from tillbook.operators.cooccurrence import Baskets
from tillbook.plans import sql
from tillbook.plans.common import as_report, load_clean_lines
from tillbook.sources import tables

_WITH_PRODUCT_MONTHS = f"""
WITH sold AS (
    SELECT *, {sql.MONTH} AS month, max({sql.MONTH}) OVER () AS latest
    FROM ({sql.DATED_CLEAN_LINES}) WHERE stock_code IS NOT NULL),
grid AS (
    SELECT stock_code, {sql.calendar("min(month)", "max(latest)", "MONTH")} AS month
    FROM sold GROUP BY stock_code)"""

_WITH_LIST_PRICES = f"""
WITH charges AS (
    SELECT stock_code, {sql.DAY} AS day, {sql.MONTH} AS month, unit_price AS price,
        greatest(count(DISTINCT invoice_no), 1) AS invoices
    FROM ({sql.DATED_CLEAN_LINES}) WHERE stock_code IS NOT NULL GROUP BY ALL),
commonest AS (
    SELECT stock_code, month, price FROM charges GROUP BY 1, 2, 3
    QUALIFY 1 = rank() OVER (PARTITION BY stock_code, month ORDER BY -count(*), price)),
usual AS (
    SELECT stock_code, month, max(price) OVER (
        PARTITION BY stock_code ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS usual
    FROM commonest),
discounts AS (
    SELECT day, IF(min(price) <= 0.9 * usual,
        (1000000 * min(price)::DECIMAL(38, 4))::BIGINT // (10000 * usual)::BIGINT, NULL) AS percent
    FROM charges JOIN usual USING (stock_code, month) GROUP BY stock_code, day, usual),
campaigns AS (
    SELECT day, -quantile_disc(-percent, 0.5) / 100 AS offer FROM discounts
    GROUP BY day HAVING count(percent) >= greatest(0.25 * count(*), 2)),
leaders AS (
    SELECT stock_code, month, price, sum(IF(offer IS NULL, invoices, 0)) AS regular,
        sum(invoices) AS seen, min(month) OVER (PARTITION BY stock_code) AS launched
    FROM charges LEFT JOIN campaigns USING (day) GROUP BY 1, 2, 3
    QUALIFY 1 = rank() OVER (PARTITION BY stock_code, month ORDER BY -regular, -seen, price)),
confirmed AS (
    SELECT * FROM leaders WHERE regular > 0 WINDOW w AS (PARTITION BY stock_code ORDER BY month)
    QUALIFY regular > 1 OR price = lag(price) OVER w OR price = lead(price) OVER w),
guessed AS (
    SELECT * FROM leaders ANTI JOIN confirmed USING (stock_code)
    QUALIFY 1 = row_number() OVER (PARTITION BY stock_code ORDER BY -regular, -seen, price)),
changes AS (
    SELECT *, lag(price) OVER (PARTITION BY stock_code ORDER BY month) AS previous
    FROM (FROM confirmed UNION ALL FROM guessed) QUALIFY previous IS DISTINCT FROM price),
periods AS (
    SELECT stock_code, IF(previous IS NULL, launched, month) AS valid_from,
        lead(month) OVER (PARTITION BY stock_code ORDER BY month) AS valid_to,
        price AS list_price, (price / previous - 1) * 100 AS change_pct
    FROM changes)"""

_WITH_PAIRS = f"""
WITH RECURSIVE items AS (
    SELECT DISTINCT invoice_no, stock_code FROM ({sql.CLEAN_LINES})
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
held AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS support FROM items),
pairs AS (
    SELECT a.stock_code, b.stock_code AS partner, a.support, b.support AS partner_support,
        count(*) AS baskets
    FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.stock_code != b.stock_code
    GROUP BY ALL)"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue and the top 10 by units sold."""
    return as_report(products.top_products(load_clean_lines(spark, data_dir)))


TOP_PRODUCTS_SQL = f"""
WITH products AS (
    SELECT stock_code, sum(sales) AS amount, sum(quantity)::BIGINT AS units,
        unnest(['sales', 'units']) AS ranked_by
    FROM ({sql.CLEAN_LINES}) WHERE stock_code IS NOT NULL GROUP BY stock_code)
SELECT ranked_by, (row_number() OVER (
        PARTITION BY ranked_by ORDER BY IF(ranked_by = 'sales', amount, units) DESC, stock_code
    ))::INT AS rank, stock_code, amount::DOUBLE AS sales, units
FROM products QUALIFY rank <= 10"""


def year_end_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Q4 sales uplift and price change relative to Q1-Q3, per product and year."""
    return as_report(products.year_end_uplift(load_clean_lines(spark, data_dir)))


YEAR_END_UPLIFT_SQL = f"""
WITH sold AS (SELECT *, quarter(invoice_date) = 4 AS late FROM ({sql.DATED_CLEAN_LINES}))
SELECT stock_code, year(invoice_date)::INT AS year, (sum(sales) FILTER (late))::DOUBLE AS q4_sales,
    coalesce(sum(sales) FILTER (NOT late), 0)::DOUBLE AS earlier_sales,
    q4_sales / nullif(earlier_sales, 0) * 3 AS uplift,
    (q4_sales / sum(quantity) FILTER (late) / (earlier_sales / sum(quantity) FILTER (NOT late)) - 1)
        * 100 AS price_change_pct
FROM sold WHERE stock_code IS NOT NULL GROUP BY 1, 2 HAVING bool_or(late)"""


def product_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each product's monthly revenue."""
    return products.compute_sales_trend(load_clean_lines(spark, data_dir))


PRODUCT_SALES_TREND_SQL = f"""{_WITH_PRODUCT_MONTHS},
series AS (
    SELECT stock_code, 12 * year(month) + month(month) AS x, coalesce(sum(sales), 0) AS y
    FROM grid LEFT JOIN sold USING (stock_code, month) GROUP BY ALL)
SELECT stock_code, count(*)::INT AS months, sum(y)::DOUBLE / count(*) AS mean_sales,
    IF(count(*) > 1, regr_slope(y, x), NULL) AS slope
FROM series GROUP BY stock_code"""


def product_abc_xyz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by revenue share (ABC) and demand variability (XYZ) for stock planning."""
    return as_report(products.classify_abc_xyz(load_clean_lines(spark, data_dir)))


PRODUCT_ABC_XYZ_SQL = f"""{_WITH_PRODUCT_MONTHS},
series AS (
    SELECT stock_code, month, sum(sales) AS sales, coalesce(sum(quantity), 0) AS units
    FROM grid LEFT JOIN sold USING (stock_code, month) GROUP BY ALL),
totals AS (
    SELECT stock_code, sum(sales) AS amount, sum(amount) OVER () AS everything,
        sum(amount) OVER (ORDER BY amount DESC, stock_code) AS so_far,
        stddev_pop(units) / avg(units) AS variation
    FROM series GROUP BY stock_code)
SELECT stock_code, amount::DOUBLE AS sales, so_far / everything * 100 AS cumulative_pct,
    CASE WHEN 5 * (so_far - amount) < 4 * everything THEN 'A'
        WHEN 20 * (so_far - amount) < 19 * everything THEN 'B' ELSE 'C' END AS value_class,
    variation,
    CASE WHEN round(variation, 12) <= 0.5 THEN 'X'
        WHEN round(variation, 12) <= 1 THEN 'Y' ELSE 'Z' END AS demand_class
FROM totals"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each product's list prices and their effective months from invoiced prices."""
    return prices.build_price_history(load_clean_lines(spark, data_dir))


PRODUCT_PRICE_HISTORY_SQL = f"{_WITH_LIST_PRICES} SELECT * FROM periods"


def mispriced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines priced far from every applicable price, such as typos and ad hoc discounts."""
    return as_report(prices.find_mispriced_lines(load_clean_lines(spark, data_dir)))


MISPRICED_LINES_SQL = f"""{_WITH_LIST_PRICES},
sold AS (SELECT *, {sql.MONTH} AS month FROM ({sql.DATED_CLEAN_LINES}) LEFT JOIN campaigns ON day = {sql.DAY})
SELECT invoice_no, customer_id, s.stock_code, invoice_date, quantity, unit_price, own.list_price,
    (sales - quantity * own.list_price::DECIMAL(38, 4))::DOUBLE AS excess
FROM sold s ASOF JOIN periods own ON s.stock_code = own.stock_code AND month >= own.valid_from
WHERE NOT EXISTS (
    FROM periods p
    WHERE p.stock_code = s.stock_code
        AND month BETWEEN p.valid_from - INTERVAL 1 MONTH AND coalesce(p.valid_to, month)
        AND (4 * abs(unit_price - p.list_price) <= p.list_price
            OR 4 * abs(unit_price - p.list_price * offer) <= p.list_price * offer))"""


def product_name_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize inconsistent stock codes and descriptions into one display name per product."""
    return products.build_name_catalog(tables.invoice_lines(spark, data_dir))


PRODUCT_NAME_CATALOG_SQL = r"""
WITH tidied AS (
    SELECT nullif(trim(regexp_replace(
        upper(nfc_normalize(COLUMNS(['stock_code', 'description']))), '[ \t\r\n]+', ' ', 'g'
    ), ' '), '') AS "\0"
    FROM invoice_lines),
spellings AS (SELECT *, count(*) AS n FROM tidied WHERE stock_code IS NOT NULL GROUP BY ALL)
SELECT stock_code AS product_code,
    any_value(description ORDER BY n DESC, description) AS product_name,
    count(description) AS names, sum(n)::BIGINT AS lines
FROM spellings GROUP BY stock_code"""


def product_quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of each product's raw quantities to expose data entry errors."""
    return profiling.compute_box_plot_stats(
        tables.invoice_lines(spark, data_dir), "quantity", ["stock_code"]
    )


PRODUCT_QUANTITY_OUTLIERS_SQL = sql.box_plot_stats("stock_code")


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate as a percentage of units sold."""
    return as_report(
        returns.compute_return_rates(tables.invoice_lines(spark, data_dir))
    )


PRODUCT_RETURN_RATES_SQL = f"""
SELECT stock_code, sum(greatest(quantity, 0))::BIGINT AS sold_units,
    count(*) FILTER (quantity <= 0) AS returned_lines,
    (-sum(least(quantity, 0)))::BIGINT AS returned_units,
    (-sum(least({sql.SALES}, 0)))::DOUBLE AS returned_value,
    returned_units / nullif(sold_units, 0) * 100 AS return_rate
FROM invoice_lines WHERE stock_code IS NOT NULL AND quantity IS NOT NULL AND unit_price > 0
GROUP BY stock_code"""


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's most recent purchase of that product (as-of join)."""
    return returns.match_returns(tables.invoice_lines(spark, data_dir)).drop(
        "unit_price"
    )


RETURN_MATCHING_SQL = f"""
WITH purchases AS (
    SELECT customer_id, stock_code, invoice_date AS purchased_at,
        sum(quantity)::BIGINT AS purchased_units
    FROM ({sql.DATED_CLEAN_LINES}) GROUP BY ALL)
SELECT invoice_no, r.customer_id, r.stock_code, invoice_date, quantity, purchased_at,
    purchased_units, {sql.full_days_between("purchased_at", "invoice_date")} AS days_held
FROM (SELECT * FROM invoice_lines WHERE quantity <= 0) r ASOF LEFT JOIN purchases p
    ON r.customer_id = p.customer_id AND r.stock_code = p.stock_code
        AND invoice_date >= purchased_at"""


def unbacked_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose returns exceed their purchases, to flag possible refund errors or abuse."""
    return returns.find_excess_returns(tables.invoice_lines(spark, data_dir))


UNBACKED_RETURNS_SQL = f"""
WITH moves AS (
    SELECT *, sum(quantity) OVER (PARTITION BY customer_id, stock_code ORDER BY {sql.DAY}) AS held
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
        AND quantity IS NOT NULL),
products AS (
    SELECT customer_id, stock_code, sum(greatest(-quantity, 0)) AS back,
        max(greatest(-held, 0)) AS excess
    FROM moves GROUP BY ALL)
SELECT customer_id, sum(back)::BIGINT AS returned_units, sum(excess)::BIGINT AS unbacked_units,
    count(*) FILTER (excess > 0) AS unbacked_products
FROM products GROUP BY customer_id HAVING unbacked_units > 0"""


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 co-purchased products for each product, with confidence and lift."""
    return baskets.compute_pair_affinity(Baskets.of(load_clean_lines(spark, data_dir)))


PRODUCT_PAIR_AFFINITY_SQL = f"""{_WITH_PAIRS}
SELECT stock_code,
    (row_number() OVER (PARTITION BY stock_code ORDER BY baskets DESC, partner))::INT AS rank,
    partner, baskets, baskets / support AS confidence,
    confidence / (partner_support / (SELECT count(DISTINCT invoice_no) FROM items)) AS lift
FROM pairs QUALIFY rank <= 10"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster co-purchased products into families, as a proxy for the categories the data lacks."""
    return baskets.find_product_families(Baskets.of(load_clean_lines(spark, data_dir)))


PRODUCT_FAMILIES_SQL = f"""{_WITH_PAIRS},
links AS (
    SELECT * FROM pairs WHERE baskets >= 3 AND 10 * baskets >= support + partner_support - baskets),
reached AS (
    SELECT stock_code, stock_code AS origin FROM items
    UNION SELECT partner, origin FROM reached JOIN links USING (stock_code) WHERE origin < partner)
SELECT stock_code, min(origin) AS family, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY stock_code"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets across invoices as candidates for product bundles."""
    return baskets.find_frequent_itemsets(Baskets.of(load_clean_lines(spark, data_dir)))


FREQUENT_PRODUCT_SETS_SQL = f"""{_WITH_PAIRS},
needed AS (SELECT greatest(5, (count(DISTINCT invoice_no) + 499) // 500) AS n FROM items),
grown AS (
    SELECT invoice_no, [stock_code] AS codes FROM held WHERE support >= (SELECT n FROM needed)
    UNION ALL
    SELECT invoice_no, list_append(codes, stock_code)
    FROM grown JOIN items USING (invoice_no) WHERE stock_code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, stock_code) >= (SELECT n FROM needed))
SELECT array_to_string(codes, '|') AS products, len(codes)::INT AS size, count(*) AS baskets
FROM grown WHERE len(codes) > 1 GROUP BY codes"""
