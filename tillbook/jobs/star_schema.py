"""Dashboard star schema: sales facts with customer, product, market and calendar dimensions.

Each numbered batch appends its own partitions to the fact, product and market tables without
modifying earlier ones. Surrogate keys are therefore stable and loads are idempotent. The customer
and calendar dimensions are rebuilt from the full fact table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    day,
    lit,
    month,
    nvl2,
    trunc,
    weekday,
    year,
)

from tillbook.functions.columns import alias_columns, single_row_df
from tillbook.functions.dates import to_month_start, to_quarter_start
from tillbook.operators import rfm
from tillbook.operators.cleaning import clean_lines, drop_nulls
from tillbook.operators.joins import collect_literal, lookup_join
from tillbook.operators.ranking import with_rank
from tillbook.operators.tasks import estimate_tasks_for_table
from tillbook.schema import DataQualityError
from tillbook.sources import files
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.tables import write_table
from tillbook.streaming.lines import MessageLog
from tillbook.streaming.sinks import HISTORY_BATCH, AppendTable

# Surrogate key of the unknown member, used when the product, market or date is null.
UNKNOWN = 0
# Co-locate the fact rows of a purchase so repeated values compress well in shuffles and files.
PURCHASE = ("day_key", "invoice_no", "customer_id")
GRAIN = (*PURCHASE, "product_key", "market_key")


def _date_key(date_col: str) -> Column:
    yyyymmdd = (
        year(date_col).cast("long") * 10_000 + month(date_col) * 100 + day(date_col)
    )
    return coalesce(yyyymmdd, lit(UNKNOWN))


class StarSchema:
    """The ``facts``, ``customers``, ``products``, ``markets`` and ``calendar`` tables in a folder.

    Facts are additive: an invoice whose lines span two batches has rows from each.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.facts = AppendTable(
            spark,
            f"{folder}/facts",
            "invoice_no string, day_key long, customer_id long, product_key long, market_key long,"
            " last_sold_at timestamp_ntz, units long, sales decimal(38,4)",
        )
        self.products = AppendTable(
            spark, f"{folder}/products", "product_key long, stock_code string"
        )
        self.markets = AppendTable(
            spark, f"{folder}/markets", "market_key long, country string"
        )
        self.messages = MessageLog(
            spark,
            folder,
            "invoice_no string, invoice_date timestamp_ntz, customer_id long, stock_code string,"
            " country string, quantity long, sales decimal(33,4)",
        )

    def load_history(self, raw_df: DataFrame) -> None:
        """Run the initial load of historical invoice lines, without deduplication."""
        if self._is_due(HISTORY_BATCH):
            self._load(clean_lines(raw_df), HISTORY_BATCH)

    def load_feed(self, messages: DataFrame, batch_id: int) -> None:
        """Load messages as zero-based batch ``batch_id``, deduplicating against earlier batches."""
        if self._is_due(batch_id):
            self._load(self.messages.admit(clean_lines(messages), batch_id), batch_id)

    def _is_due(self, batch_id: int) -> bool:
        """Return whether a batch is pending and, if so, mark it started. Enforces batch order."""
        loads_dir = f"{self.folder}/loads"
        started = sorted(
            map(int, files.list_partition_values(self.spark, loads_dir, "begun"))
        )
        completed = set(
            map(int, files.list_partition_values(self.spark, loads_dir, "done"))
        )
        if batch_id in completed:
            return False
        if (
            started
            and batch_id != started[-1]
            and (batch_id < started[-1] or started[-1] not in completed)
        ):
            raise ValueError(
                f"load {batch_id} cannot follow load {started[-1]}, later or unfinished"
            )
        files.mark_complete(self.spark, f"{loads_dir}/begun={batch_id}")
        return True

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            keyed_df = lines.withColumn("day_key", _date_key("invoice_date"))
            for dimension in (self.products, self.markets):
                surrogate_key, natural_key = dimension.columns
                self._add_members(dimension, lines, batch_id)
                dim_df = dimension.read().drop("batch")
                keyed_df = lookup_join(
                    keyed_df, dim_df, [natural_key], "left", skewed_like=lines
                )
                keyed_df = keyed_df.withColumn(
                    surrogate_key, nvl2(natural_key, surrogate_key, lit(UNKNOWN))
                )
            measures = alias_columns(
                last_sold_at=F.max("invoice_date"),
                units=F.sum("quantity"),
                sales=F.sum("sales"),
            )
            grouped = keyed_df.repartition(
                estimate_tasks_for_table(lines), *PURCHASE
            ).groupBy(*GRAIN)
            self.facts.append(grouped.agg(*measures), batch_id, sort_by=PURCHASE)

            all_facts_df = self.facts.read().withColumnRenamed(
                "last_sold_at", "invoice_date"
            )
            write_table(
                rfm.build_scored_customers(all_facts_df), self.folder, "customers"
            )
            write_table(_calendar(all_facts_df), self.folder, "calendar")
            self.check()
        files.mark_complete(self.spark, f"{self.folder}/loads/done={batch_id}")

    def _add_members(
        self, dimension: AppendTable, lines: DataFrame, batch_id: int
    ) -> None:
        """Append new members in natural key order, with surrogate keys after the current maximum."""
        surrogate_key, natural_key = dimension.columns
        existing_df = dimension.read().filter(col("batch") < batch_id)
        new_df = (
            drop_nulls(lines, natural_key)
            .select(natural_key)
            .distinct()
            .join(existing_df, natural_key, "left_anti")
        )
        max_key = collect_literal(existing_df, F.max(surrogate_key))
        next_key = (coalesce(max_key, lit(UNKNOWN)) + col("rank")).alias(surrogate_key)
        keyed_df = with_rank(new_df, [natural_key]).select(next_key, natural_key)
        unknown_df = single_row_df(self.spark, **{surrogate_key: lit(UNKNOWN)}).filter(
            max_key.isNull()
        )
        dimension.append(
            keyed_df.unionByName(unknown_df, allowMissingColumns=True), batch_id
        )

    def dimensions(self) -> dict[str, DataFrame]:
        """Return the dimension tables, keyed by their foreign key column in the fact table."""
        return {
            "customer_id": self.spark.read.parquet(f"{self.folder}/customers"),
            "product_key": self.products.read().drop("batch"),
            "market_key": self.markets.read().drop("batch"),
            "day_key": self.spark.read.parquet(f"{self.folder}/calendar"),
        }

    def check(self) -> None:
        """Raise :class:`DataQualityError` unless each foreign key has exactly one dimension row."""
        dimensions = self.dimensions()
        keys_df = self.facts.read().unpivot([], list(dimensions), "key", "value")
        keys_df = keys_df.withColumn("listed", lit(0))
        for key, dim_df in dimensions.items():
            keys_df = keys_df.union(dim_df.select(lit(key), key, lit(1)))
        is_violation = (F.min("listed") == 0) & (F.sum("listed") != 1)
        violations_df = (
            keys_df.groupBy("key", "value").agg(is_violation.alias("bad")).filter("bad")
        )
        if counts := dict(violations_df.groupBy("key").count().collect()):
            raise DataQualityError(
                f"keys of facts that do not match exactly one row: {counts}"
            )

    def sales(self) -> DataFrame:
        """Aggregate facts across all batches and join product, market and date attributes."""
        facts_df = self.facts.read()
        dimensions = self.dimensions()
        grouped = facts_df.repartition(
            estimate_tasks_for_table(facts_df), *PURCHASE
        ).groupBy(*GRAIN)
        sales_df = grouped.agg(
            *alias_columns(units=F.sum("units"), sales=F.sum("sales"))
        )
        for key in ("product_key", "market_key", "day_key"):
            sales_df = lookup_join(
                sales_df, dimensions[key], [key], skewed_like=facts_df
            )
        natural_keys = ("invoice_no", "day", "customer_id", "stock_code", "country")
        return sales_df.select(
            *natural_keys, "product_key", "market_key", "units", "sales"
        )


def _calendar(lines: DataFrame) -> DataFrame:
    """Build the date dimension: every day of each year with invoices, plus the unknown member."""
    years_df = drop_nulls(lines, "invoice_date").select(
        trunc("invoice_date", "year").alias("first")
    )
    days_df = years_df.distinct().selectExpr(
        "first",
        "explode(sequence(0, datediff(add_months(first, 12), first) - 1)) AS step",
    )
    unknown_df = single_row_df(lines.sparkSession, day=lit(None).cast("date"))
    date_attributes = alias_columns(
        day_key=_date_key("day"),
        day="day",
        weekday=weekday("day") + 1,
        month=to_month_start("day"),
        quarter=to_quarter_start("day"),
        year=year("day"),
    )
    return unknown_df.union(days_df.select(date_add("first", "step"))).select(
        *date_attributes
    )
