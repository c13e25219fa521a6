"""Dashboard KPIs, updated incrementally from the live feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from tillbook import rules
from tillbook.functions.columns import alias_columns
from tillbook.functions.dates import (
    to_utc_ntz,
    to_day,
    epoch_seconds,
    to_month_index,
    to_month_start,
)
from tillbook.functions.measures import growth_pct, line_sales, total
from tillbook.operators import rfm
from tillbook.operators.cleaning import clean_lines, drop_nulls, is_clean
from tillbook.operators.ranking import top_k
from tillbook.operators.sales import aggregate_sales, with_order_value
from tillbook.schema import LINE_FEED_SCHEMA
from tillbook.streaming import feed
from tillbook.streaming.job import StreamingJob
from tillbook.streaming.lines import MessageLog
from tillbook.streaming.sinks import HISTORY_BATCH, SHARD_DAYS, AppendTable, UpsertTable


class PeriodKpis(StreamingJob):
    """Maintain sales, orders and average order value per day or shorter period from on-time lines.

    A period's KPIs are published immediately and updated as more lines arrive. Late, future-dated
    and undated messages are deduplicated and quarantined in a separate table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period_hours: int = 24,
        lateness_hours: int = rules.ALLOWED_LATENESS_HOURS,
    ):
        super().__init__(spark, folder)
        self.period_seconds = 3600 * period_hours
        self.lateness_hours = lateness_hours
        quarantine_schema = f"{LINE_FEED_SCHEMA.toDDL()}, reason string"
        log_schema = f"period long, invoice_no string, sales decimal(33,4), aside struct<{quarantine_schema}>"
        self.log = MessageLog(spark, folder, log_schema)
        self.untimely = AppendTable(spark, f"{folder}/set_aside", quarantine_schema)
        self.orders = UpsertTable(
            spark,
            f"{folder}/orders",
            "period long, invoice_no string",
            ["period", "invoice_no"],
            shard=f"period * {period_hours:d} DIV {24 * SHARD_DAYS}",
        )
        schema = "period_start timestamp_ntz, sales decimal(38,4), orders long"
        self.figures = UpsertTable(
            spark,
            f"{folder}/figures",
            f"{schema}, average_order_value double",
            ["period_start"],
        )

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Add new on-time sales and orders to their periods and quarantine untimely messages."""
        reason = feed.lateness_reason(self.lateness_hours)
        quarantine_record = struct(*LINE_FEED_SCHEMA.names, reason.alias("reason"))
        enriched = messages.withColumns(
            {
                "period": floor(
                    floor(epoch_seconds("invoice_date")) / self.period_seconds
                ),
                "sales": line_sales(),
                "aside": when(reason.isNotNull(), quarantine_record),
            }
        )
        new_messages = self.log.admit(
            enriched.filter(isnotnull("aside") | is_clean()), batch_id
        )
        self.untimely.append(
            drop_nulls(new_messages, "aside").select("aside.*"), batch_id
        )

        lines = new_messages.filter("aside IS NULL")
        new_orders = self.orders.insert_new(drop_nulls(lines, "invoice_no"), batch_id)
        period_start = to_utc_ntz(
            timestamp_seconds(col("period") * self.period_seconds)
        )
        deltas = lines.selectExpr("period", "sales", "0L AS orders").union(
            new_orders.selectExpr("period", "NULL", "1L")
        )
        kpis = (
            deltas.withColumn("period_start", period_start)
            .unionByName(self.figures.read(before=batch_id), allowMissingColumns=True)
            .groupBy("period_start")
            .agg(
                *alias_columns(
                    sales=F.sum("sales"), orders=F.sum("orders"), news=count("period")
                )
            )
        )
        self.figures.upsert(with_order_value(kpis.filter("news > 0")), batch_id)

    def result(self) -> DataFrame:
        return self.figures.read()

    def set_aside(self) -> DataFrame:
        """Return the quarantined messages with the ``reason`` each was not on time."""
        return self.untimely.read().drop("batch")


class RollingTopProducts(StreamingJob):
    """Rank the top ``k`` products by on-time sales per sliding window of ``days`` calendar days."""

    def __init__(self, spark: SparkSession, folder: str, days: int = 7, k: int = 10):
        super().__init__(spark, folder)
        self.days, self.k = days, k
        self.log = MessageLog(
            spark, folder, "day int, stock_code string, sales decimal(33,4)"
        )
        self.totals = UpsertTable(
            spark,
            f"{folder}/totals",
            "end_day int, stock_code string, sales decimal(38,4)",
            ["end_day", "stock_code"],
            shard=f"end_day DIV {SHARD_DAYS}",
        )
        schema = "last_day date, rank int, stock_code string, sales decimal(38,4)"
        self.lists = UpsertTable(spark, f"{folder}/lists", schema, ["last_day", "rank"])

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Rerank only the previous top ``k`` and the updated totals, as totals never decrease."""
        valid_lines = clean_lines(
            drop_nulls(messages, "stock_code").filter(feed.is_on_time())
        )
        dated_lines = valid_lines.withColumn("day", unix_date(to_day("invoice_date")))
        lines = self.log.admit(dated_lines, batch_id)
        end_day = explode(sequence("day", col("day") + self.days - 1)).alias("end_day")
        deltas = aggregate_sales(lines, "day", "stock_code").select(
            end_day, "stock_code", "sales"
        )
        existing_totals = self.totals.read(before=batch_id, only=deltas.drop("sales"))
        totals = aggregate_sales(existing_totals.unionByName(deltas), *self.totals.keys)

        last_day = date_from_unix_date("end_day").alias("last_day")
        updated_totals = self.totals.upsert(totals, batch_id).select(
            last_day, "stock_code", "sales"
        )
        candidates = (
            self.lists.read(before=batch_id, only=updated_totals.select("last_day"))
            .unionByName(updated_totals, allowMissingColumns=True)
            .groupBy("last_day", "stock_code")
            .agg(F.max("sales").alias("sales"))
        )
        top_products = top_k(
            candidates, self.k, [desc("sales"), "stock_code"], ["last_day"]
        )
        self.lists.upsert(top_products, batch_id)

    def result(self) -> DataFrame:
        return self.lists.read()


class MonthlyCards(StreamingJob):
    """Maintain monthly sales, orders, average order value and growth.

    Late-arriving lines update the month of their invoice date.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = MessageLog(spark, folder)
        self.orders = UpsertTable(
            spark,
            f"{folder}/orders",
            "month_number int, invoice_no string, month date",
            ["month_number", "invoice_no"],
            shard="month_number",
        )
        self.cards = UpsertTable(
            spark,
            f"{folder}/cards",
            "month date, sales decimal(38,4), orders long, average_order_value double,"
            " growth_pct double",
            ["month"],
        )

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Add new lines and orders to their monthly totals and upsert the KPIs that changed."""
        lines = self.log.admit(
            clean_lines(drop_nulls(messages, "invoice_date")), batch_id
        )
        lines = lines.withColumn("month", to_month_start("invoice_date"))
        order_lines = drop_nulls(lines, "invoice_no").withColumn(
            "month_number", to_month_index("month")
        )
        new_orders = self.orders.insert_new(order_lines, batch_id)
        existing_kpis = self.cards.read(before=batch_id)
        monthly_totals = (
            existing_kpis.unionByName(
                lines.select("month", "sales", "message_id"), True
            )
            .unionByName(new_orders.select("month", lit(1).alias("orders")), True)
            .groupBy("month")
            .agg(
                F.sum("sales").alias("sales"),
                total("orders").alias("orders"),
                count("message_id").alias("new_lines"),
            )
        )
        # An unpartitioned window is safe here because there is only one row per month.
        month_window = Window.orderBy(to_month_index("month"))
        growth = growth_pct(
            "sales", F.sum("sales").over(month_window.rangeBetween(-1, -1))
        )
        is_revised = F.sum("new_lines").over(month_window.rangeBetween(-1, 0)) > 0
        kpis = monthly_totals.withColumns({"growth_pct": growth, "revised": is_revised})
        self.cards.upsert(with_order_value(kpis.filter("revised")), batch_id)

    def result(self) -> DataFrame:
        return self.cards.read()


class LabelSales(StreamingJob):
    """Maintain daily line counts and sales by historical customer label, defaulting to 'New'."""

    KEYS = ("day", *rfm.LABELS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        label_schema = "is_top_20 string, status string"
        self.log = MessageLog(spark, folder)
        self.labels = AppendTable(
            spark, f"{folder}/labels", f"customer_id long, {label_schema}"
        )
        schema = f"day date, {label_schema}, lines long, sales decimal(38,4)"
        self.figures = UpsertTable(spark, f"{folder}/figures", schema, self.KEYS)

    def load_history(self, raw_lines: DataFrame) -> None:
        """Compute customer labels from the history. They are written once and never updated."""
        if not self.has_history:
            self.labels.append(
                rfm.build_labelled_customers(clean_lines(raw_lines)), HISTORY_BATCH
            )
            self.mark_history()

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Add new lines to their daily totals."""
        lines = self.log.admit(
            clean_lines(drop_nulls(messages, "invoice_date")), batch_id
        )
        lines = lines.withColumns({"day": to_day("invoice_date"), "lines": lit(1)})
        labelled = rfm.label_lines(lines, self.labels.read()).fillna(
            rules.NEW, list(rfm.LABELS)
        )
        daily_totals = (
            self.figures.read(before=batch_id, only=lines.select("day"))
            .unionByName(labelled.select(*self.figures.columns))
            .groupBy(*self.KEYS)
            .agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
        )
        self.figures.upsert(daily_totals, batch_id)

    def result(self) -> DataFrame:
        return self.figures.read()
