"""Statistics that describe raw lines before anything is cleaned."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    getbit,
    greatest,
    grouping,
    inline,
    isnan,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampNTZType,
)

from tillbook.functions.columns import (
    as_column,
    alias_columns,
    single_row_df,
    explode_records,
)
from tillbook.functions.dates import epoch_seconds
from tillbook.functions.measures import finite_or_null, line_sales, total
from tillbook.operators import cleaning
from tillbook.operators.joins import with_summary
from tillbook.operators.quantiles import (
    Measure,
    compute_order_statistics,
    compute_percentiles,
)
from tillbook.operators.segments import top_customers
from tillbook.schema import quoted
from tillbook.sources.scratch import materialize

QUARTILES = (25, 50, 75)
BOX_PLOT_STATS = ("q1", "median", "q3", "low_whisker", "high_whisker", "outliers")
# The columns of raw lines that the data-quality report gives statistics for.
PROFILED_COLUMNS = ("quantity", "unit_price", "customer_id")


def get_table_shape(rows: DataFrame) -> DataFrame:
    """The number of rows and columns, and the column names joined by commas."""
    names = lit(",".join(rows.columns))
    return rows.agg(
        *alias_columns(
            rows=F.count("*"), columns=lit(len(rows.columns)), column_names=names
        )
    )


def preview(rows: DataFrame, order: Sequence[str] = (), count: int = 5) -> DataFrame:
    """The first rows by ``order``. A table has no order of its own, so the default is by value."""
    return rows.orderBy(*map(quoted, order or rows.columns)).limit(count)


def _is_missing(field: StructField) -> Column:
    name = quoted(field.name)
    is_float = isinstance(field.dataType, (FloatType, DoubleType))
    return isnull(name) | isnan(name) if is_float else isnull(name)


def null_counts(rows: DataFrame) -> DataFrame:
    """The null or NaN values of every column, from one scan."""
    fields = list(enumerate(rows.schema))
    counts = rows.agg(
        *[count_if(_is_missing(field)).alias(f"c{i}") for i, field in fields]
    )
    return counts.select(
        explode_records(
            {"column_name": lit(f.name), "missing_count": f"c{i}"} for i, f in fields
        )
    )


def _rounded_percent(part: str, whole: str) -> Column:
    """Half up to two decimals, in whole numbers, since a double can fall just short of a half."""
    return expr(f"((20000 * {part} + {whole}) DIV nullif(2 * {whole}, 0)) / 100D")


def compute_missing_customer_share(raw: DataFrame) -> DataFrame:
    """The lines without a customer, and their percentage rounded half up to two decimals."""
    missing = count_if(_is_missing(raw.schema["customer_id"]))
    counts = raw.agg(*alias_columns(lines=F.count("*"), missing_lines=missing))
    return counts.withColumn("missing_pct", _rounded_percent("missing_lines", "lines"))


def count_returned_lines(raw: DataFrame) -> DataFrame:
    """The number of lines that cancel or return goods."""
    return raw.agg(count_if(cleaning.is_return()).alias("returned_lines"))


def _as_number(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampNTZType):
        return epoch_seconds(quoted(field.name)).cast("double")
    return finite_or_null(quoted(field.name))


def describe(rows: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Exact count, mean, sample deviation, extremes and quartiles, one row per column.

    By default every numeric and timestamp column is described, timestamps as seconds since 1970
    and without a deviation. NaN and infinite values count as missing. The table is scanned three
    times, however many columns there are.
    """
    measurable = (NumericType, TimestampNTZType)
    fields = [rows.schema[name] for name in columns] or [
        field for field in rows.schema if isinstance(field.dataType, measurable)
    ]
    slots = {f"c{i}": field for i, field in enumerate(fields)}
    values = rows.select(
        *[_as_number(field).alias(slot) for slot, field in slots.items()]
    )

    def moments(slot: str, field: StructField) -> Column:
        deviation = (
            "NULL" if isinstance(field.dataType, TimestampNTZType) else f"std({slot})"
        )
        return struct(
            *alias_columns(measure=lit(slot), column_name=lit(field.name)),
            expr(f"count({slot}) AS value_count"),
            expr(f"count(*) - count({slot}) AS missing_count"),
            expr(f"avg({slot}) AS mean"),
            expr(f"double({deviation}) AS std"),
            expr(f"min({slot}) AS minimum"),
            expr(f"max({slot}) AS maximum"),
        )

    every_column = array(*[moments(*entry) for entry in slots.items()])
    summary = materialize(
        values.agg(every_column.alias("columns")).select(inline("columns"))
    )
    lowest = summary.select("measure", "minimum").collect()
    measures = [Measure(slot, origin=minimum or 0.0) for slot, minimum in lowest]
    statistics = ("mean", "std", "minimum", "p25", "p50", "p75", "maximum")
    return summary.join(
        compute_percentiles(values, measures, QUARTILES), "measure", "left"
    ).select("column_name", "value_count", "missing_count", *statistics)


def compute_quartile_fences(statistics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """From order statistics to each group's quartiles and its fences for :func:`within_fences`.

    A quartile lies a whole number of quarters between two values, so eight times a fence is an
    exact decimal with no more places than the values have.
    """

    def quadruple(percentile: int) -> str:
        exact = "4 * CAST(low AS DECIMAL(38, 4)) + (CAST(high AS DECIMAL(38, 4)) - low) * quarters"
        return f"max(IF(percentile = {percentile}, {exact}, NULL))"

    return (
        statistics.withColumn("quarters", expr("weight DIV 25"))
        .groupBy(*by)
        .agg(
            *[expr(f"double({quadruple(p)}) / 4 AS p{p}") for p in QUARTILES],
            expr(f"5 * {quadruple(25)} - 3 * {quadruple(75)} AS low_fence_x8"),
            expr(f"5 * {quadruple(75)} - 3 * {quadruple(25)} AS high_fence_x8"),
        )
    )


def within_fences() -> Column:
    """Whether ``value`` lies at most 1.5 interquartile ranges outside the quartiles."""
    return expr(
        "8 * CAST(value AS DECIMAL(38, 4)) BETWEEN low_fence_x8 AND high_fence_x8"
    )


def summarise_histogram(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summary statistics and ``BOX_FIGURES`` from a stored ``count`` per group and ``value``.

    Whiskers end at the most extreme values within the fences, and never inside the box. Deviations
    are summed around the median, which keeps the variance accurate for values far from zero.
    """
    statistics = compute_order_statistics(
        histogram, ["value"], QUARTILES, by, counts="count"
    )
    inside = when(within_fences(), expr("double(value)"))
    offset = "(double(value) - p50)"
    squares = (
        f"sum(count * pow({offset}, 2)) - pow(sum(count * {offset}), 2) / sum(count)"
    )
    q1, q3 = F.max("p25"), F.max("p75")
    figures = alias_columns(
        lines=total("count"),
        mean=expr("sum(count * double(value)) / sum(count)"),
        std=expr(f"sqrt(try_divide({squares}, sum(count) - 1))"),
        minimum=F.min("value"),
        maximum=F.max("value"),
        q1=q1,
        median=F.max("p50"),
        q3=q3,
        low_whisker=least(q1, F.min(inside)),
        high_whisker=greatest(q3, F.max(inside)),
        outliers=total("count", where=~within_fences()),
    )
    return (
        with_summary(histogram, compute_quartile_fences(statistics, by), by)
        .groupBy(*by)
        .agg(*figures)
    )


def compute_box_plot_stats(
    rows: DataFrame, column: str = "quantity", by: Sequence[str] = ()
) -> DataFrame:
    """The figures of a box plot of a whole-number or money column, overall or per group."""
    values = cleaning.drop_nulls(rows, *by, column)
    histogram = materialize(values.groupBy(*by, col(column).alias("value")).count())
    return summarise_histogram(histogram, by).select(*by, "lines", *BOX_PLOT_STATS)


def _null_bitmask(raw: DataFrame) -> Column:
    """A number with one bit for each column, which is set where the value is missing."""
    return sum(
        _is_missing(field).cast("long") * 2**bit for bit, field in enumerate(raw.schema)
    )


def _build_histograms(raw: DataFrame) -> DataFrame:
    """The ``count`` of raw lines per ``column_name`` in ``PROFILED`` and its ``value``.

    Quantities are also told apart by their lines' ``nulls``. ``sales`` is the sum over the lines
    with a positive quantity, and null if there is none.
    """
    sales = when(col("quantity") > 0, zeroifnull(line_sales()))
    facts = raw.select(
        *PROFILED_COLUMNS, *alias_columns(sales=sales, nulls=_null_bitmask(raw))
    )
    figures = alias_columns(
        column_name=coalesce(
            *[when(grouping(name) == 0, name) for name in PROFILED_COLUMNS]
        ),
        count=F.count("*"),
        sales=F.sum("sales"),
    )
    sets = [
        [name, "nulls"] if name == "quantity" else [name] for name in PROFILED_COLUMNS
    ]
    tally = facts.groupingSets(sets, *PROFILED_COLUMNS, "nulls").agg(*figures)
    return tally.withColumn("value", coalesce(*PROFILED_COLUMNS))


def _to_report_rows(
    rows: DataFrame, entries: list[tuple[str, Column, str, Column | str]]
) -> DataFrame:
    """One report row per input row and entry of section, item, metric and value."""
    return rows.select(
        explode_records(
            {
                "section": lit(section),
                "item": item,
                "metric": lit(metric),
                "value": as_column(value).cast("double"),
            }
            for section, item, metric, value in entries
        )
    )


def _build_count_sections(quantities: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Shape, missing values and returns, from a ``count`` per ``quantity`` and ``nulls``."""
    missing = {
        name: total("count", where=getbit("nulls", lit(bit)) == 1)
        for bit, name in enumerate(columns)
    }
    returns = total("count", where=cleaning.is_return())
    totals = quantities.agg(
        *alias_columns(lines=total("count"), returns=returns, **missing)
    )
    entries = [
        ("shape", lit("table"), "rows", "lines"),
        ("shape", lit("table"), "columns", lit(len(columns))),
        *[("missing", lit(name), "count", name) for name in columns],
        (
            "missing",
            lit("customer_id"),
            "percent",
            _rounded_percent("customer_id", "lines"),
        ),
        ("returns", lit("quantity"), "lines", "returns"),
    ]
    return _to_report_rows(totals, entries)


def _summary_entries(count: Column | str, quartiles: Sequence[str]) -> list[tuple]:
    metrics = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")
    values = (count, "mean", "std", "minimum", *quartiles, "maximum")
    return [("summary", col("column_name"), *entry) for entry in zip(metrics, values)]


def _box_entries(item: Column) -> list[tuple]:
    whiskers = [("box", item, name, name) for name in ("low_whisker", "high_whisker")]
    return [*whiskers, ("box", item, "outliers", zeroifnull("outliers"))]


def _build_top_customers_section(purchases: DataFrame) -> DataFrame:
    best = top_customers(cleaning.drop_nulls(purchases, "customer_id"))
    return _to_report_rows(
        best, [("top_customers", expr("string(customer_id)"), "sales", "sales")]
    )


def profile_raw_lines(raw: DataFrame) -> DataFrame:
    """The data-quality report on raw lines, as ``section, item, metric, value`` rows.

    The lines are read once and not copied, which suits text that is costly to parse. Every figure
    comes from a tally of their values.
    """
    tally = materialize(_build_histograms(raw))
    histograms = cleaning.drop_nulls(tally, "value").select(
        "column_name", "value", "count"
    )
    summaries = single_row_df(
        raw.sparkSession, column_name=explode(lit(list(PROFILED_COLUMNS)))
    ).join(summarise_histogram(histograms, ["column_name"]), "column_name", "left")
    described = _summary_entries(zeroifnull("lines"), ("q1", "median", "q3"))
    described += _box_entries(col("column_name"))
    sections = [
        _build_count_sections(tally.filter("column_name = 'quantity'"), raw.columns),
        _to_report_rows(summaries, described).filter(
            "section = 'summary' OR item = 'quantity'"
        ),
        _build_top_customers_section(cleaning.drop_nulls(tally, "sales")),
    ]
    return reduce(DataFrame.unionByName, sections)


def profile_typed_table(raw: DataFrame) -> DataFrame:
    """The same report on a stored, typed table, with statistics of every number and time in it.

    Times and invoice numbers hardly repeat, so they are scanned where they lie and not tallied.
    """
    quantities = materialize(
        raw.groupBy("quantity", _null_bitmask(raw).alias("nulls")).count()
    )
    histogram = cleaning.drop_nulls(quantities, "quantity").selectExpr(
        "quantity AS value", "count"
    )
    sections = [
        _build_count_sections(quantities, raw.columns),
        _to_report_rows(
            describe(raw), _summary_entries("value_count", ("p25", "p50", "p75"))
        ),
        _to_report_rows(summarise_histogram(histogram), _box_entries(lit("quantity"))),
        _build_top_customers_section(
            cleaning.with_sales(cleaning.keep_positive_quantity(raw))
        ),
    ]
    return reduce(DataFrame.unionByName, sections)
