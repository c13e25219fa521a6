"""SQL fragments shared by the report queries, written for readability rather than performance."""

LINE_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
SALES = "quantity * unit_price::DECIMAL(38, 4)"
IS_CLEAN = "customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0"
MONTH = "date_trunc('month', invoice_date)::DATE"
DAY = "invoice_date::DATE"

CLEAN_LINES = f"SELECT *, {SALES} AS sales FROM invoice_lines WHERE {IS_CLEAN}"
DATED_CLEAN_LINES = f"{CLEAN_LINES} AND invoice_date IS NOT NULL"
BASIC_CLEAN_LINES = f"SELECT *, {SALES} AS sales FROM invoice_lines WHERE customer_id IS NOT NULL AND quantity > 0"


def full_days_between(start: str, end: str) -> str:
    """Return SQL that counts the full 24-hour periods between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def calendar(start: str, end: str, unit: str) -> str:
    """Return SQL for a daily or monthly date series from ``start`` to ``end``, inclusive."""
    return f"unnest(generate_series({start}, {end}, INTERVAL 1 {unit}))::DATE"


def percentile_x100(column: str, percentile: int | str) -> str:
    """Return a SQL aggregate for a linearly interpolated percentile, scaled by 100 to stay exact."""
    sorted_values = (
        f"list_sort(list({column}::DECIMAL(38, 4)) FILTER ({column} IS NOT NULL))"
    )
    position = f"((count({column}) - 1) * {percentile})"
    return f"""({sorted_values}[{position} // 100 + 1] * (100 - {position} % 100)
        + coalesce({sorted_values}[{position} // 100 + 2], 0) * ({position} % 100))"""


def customers(lines_table: str, partition_expr: str = "0") -> str:
    """Return SQL for each customer's RFM metrics, scores and labels, per ``partition_expr``."""

    def build_quintile_edges(column: str) -> str:
        return f"[{', '.join(percentile_x100(column, p) for p in (20, 40, 60, 80))}] AS {column}_edges"

    def count_edges_below(column: str) -> str:
        return " + ".join(
            f"({column}_edges[{i}] < 100 * {column})::INT" for i in (1, 2, 3, 4)
        )

    return f"""
    WITH totals AS (
        SELECT {partition_expr} AS part, customer_id, max(invoice_date) AS last_purchase,
            count(DISTINCT invoice_no) AS frequency, coalesce(sum(sales), 0) AS monetary
        FROM {lines_table} GROUP BY ALL),
    measures AS (
        SELECT *, max(last_purchase) OVER (PARTITION BY part) AS latest_purchase,
            1 + {full_days_between("last_purchase", "latest_purchase")} AS recency,
            row_number() OVER (PARTITION BY part ORDER BY frequency, customer_id) AS standing
        FROM totals),
    cuts AS (
        SELECT part, {build_quintile_edges("recency")}, {build_quintile_edges("standing")}, {build_quintile_edges("monetary")}
        FROM measures GROUP BY part)
    SELECT measures.*,
        5 - ({count_edges_below("recency")}) AS r_score,
        1 + {count_edges_below("standing")} AS f_score,
        1 + {count_edges_below("monetary")} AS m_score,
        100 * monetary >= monetary_edges[4] AS high_value,
        coalesce(recency > 180, false) AS churned,
        IF(high_value, 'High-Value', 'Standard') AS is_top_20,
        IF(churned, 'Churned', 'Active') AS status,
        IF(high_value, 'Top 20% High-Value', 'Standard Client') AS segment,
        churned::INT AS is_churned
    FROM measures JOIN cuts USING (part)"""


WITH_CUSTOMERS = f"WITH sold AS ({CLEAN_LINES}), customers AS ({customers('sold')})"
WITH_DATED_CUSTOMERS = (
    f"WITH sold AS ({DATED_CLEAN_LINES}), customers AS ({customers('sold')})"
)
WITH_BASIC_CUSTOMERS = (
    f"WITH sold AS ({BASIC_CLEAN_LINES}), customers AS ({customers('sold')})"
)


def csv_text(field: str) -> str:
    """Return SQL that converts a CSV field to null if it is empty or a null marker."""
    return f"IF({field} IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, {field})"


def _csv_integer(field: str) -> str:
    return (
        rf"TRY_CAST(regexp_extract({field}, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS BIGINT)"
    )


TYPED_FIELDS = rf"""
    {csv_text("invoice_no")} AS invoice_no,
    {csv_text("stock_code")} AS stock_code,
    {csv_text("description")} AS description,
    {_csv_integer("quantity")} AS quantity,
    IF(regexp_full_match(invoice_date, ' *\d\d?/\d\d?/\d{{4}} \d\d?:\d\d(:\d\d)? *')
            AND invoice_date NOT LIKE '%/0000 %',
        try_strptime(trim(invoice_date), ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']), NULL
    ) AS invoice_date,
    IF(regexp_full_match(unit_price, ' *[+-]?[0-9]+(\.[0-9]+)? *'),
        TRY_CAST(unit_price AS DECIMAL(12, 4)), NULL) AS unit_price,
    {_csv_integer("customer_id")} AS customer_id,
    {csv_text("country")} AS country"""
TYPED_CSV = f"SELECT line_no, {TYPED_FIELDS} FROM csv_lines"
TYPED_FRAME = """
    SELECT * REPLACE (
        IF(isfinite(unit_price), TRY_CAST(unit_price::VARCHAR AS DECIMAL(12, 4)), NULL)
            AS unit_price,
        IF(customer_id = floor(customer_id), TRY_CAST(customer_id AS BIGINT), NULL) AS customer_id)
    FROM frame_lines"""


def box_plot_stats(group_column: str | None = None) -> str:
    """Return SQL for box-plot statistics of the raw quantities, overall or per ``group_column``."""
    return f"""
    WITH counted AS (
        SELECT *, {group_column or 0} AS part FROM invoice_lines
        WHERE part IS NOT NULL AND quantity IS NOT NULL),
    boxes AS (
        SELECT part, {percentile_x100("quantity", 25)} AS lower, {percentile_x100("quantity", 50)} AS middle,
            {percentile_x100("quantity", 75)} AS upper
        FROM counted GROUP BY part),
    fenced AS (
        SELECT *, 200 * quantity::DECIMAL(38, 4)
            BETWEEN 5 * lower - 3 * upper AND 5 * upper - 3 * lower AS inside
        FROM counted JOIN boxes USING (part))
    SELECT {f"{group_column}," if group_column else ""} count(*) AS lines, max(lower)::DOUBLE / 100 AS q1,
        max(middle)::DOUBLE / 100 AS median, max(upper)::DOUBLE / 100 AS q3,
        least(q1, min(quantity) FILTER (inside)) AS low_whisker,
        greatest(q3, max(quantity) FILTER (inside)) AS high_whisker,
        count(*) FILTER (NOT inside) AS outliers
    FROM fenced GROUP BY ({group_column or ""})"""
