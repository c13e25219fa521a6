"""Streaming jobs that store feed lines exactly once per message, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnull,
    lit,
    when,
)

from tillbook.functions.dates import epoch_seconds, to_month_start
from tillbook.functions.measures import line_sales
from tillbook.operators import cleaning
from tillbook.operators.tasks import estimate_tasks_for_table
from tillbook.schema import LINE_COLUMNS, LINE_FIELDS_DDL
from tillbook.sources.scratch import materialize
from tillbook.streaming.job import StreamingJob
from tillbook.streaming.sinks import HISTORY_BATCH, SHARD_DAYS, AppendTable, UpsertTable

_STORED_LINE_DDL = f"message_id long, {LINE_FIELDS_DDL}, sales decimal(33,4)"
# Columns of a clean line required to compute running totals.
SALE_DDL = "invoice_no string, invoice_date timestamp_ntz, customer_id long, sales decimal(33,4)"


class MessageLog:
    """Deduplication log of a job's processed messages, projected to the ``columns`` it needs.

    All deliveries of a message share the same ``sent_at``, so lookups scan only that time range.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: str = SALE_DDL):
        self.table = UpsertTable(
            spark,
            f"{folder}/counted_messages",
            f"sent_second long, message_id long, {columns}",
            ["sent_second", "message_id"],
            shard=f"sent_second DIV {SHARD_DAYS * 86_400}",
        )

    def admit(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the deduplicated messages not seen in an earlier batch.

        ``messages`` is read only once. Each task drops duplicates before the shuffle,
        so a frequently redelivered message does not cause skew.
        """
        timestamped = messages.withColumn(
            "sent_second", floor(epoch_seconds("sent_at")).cast("long")
        )
        return self.table.insert_new(
            materialize(timestamped[self.table.columns]), batch_id
        )


class FeedLanding(StreamingJob):
    """Route each message to the clean lines or the quarantine.

    Both are stored in one table partitioned by ``outcome``, so each batch needs a single write.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{_STORED_LINE_DDL}, outcome string, sent_month date"
        self.table = AppendTable(
            spark, f"{folder}/lines", schema, ["outcome", "sent_month"]
        )

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Append new messages with their cleaning outcome."""
        classified = messages.withColumns(
            {
                "outcome": cleaning.cleaning_outcome(),
                "sales": when(cleaning.is_clean(), line_sales()),
                "sent_month": to_month_start("sent_at"),
            }
        )
        self.table.append_new(classified, ["message_id"], batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select("message_id", *LINE_COLUMNS, "outcome", "sales")

    def clean_lines(self) -> DataFrame:
        """Return the lines that passed every cleaning rule."""
        return self.result().filter(col("outcome") == cleaning.CLEAN).drop("outcome")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, with the first failed rule in ``outcome``."""
        return self.result().filter(col("outcome") != cleaning.CLEAN).drop("sales")


class MonthlyLines(StreamingJob):
    """Store clean historical and feed lines, partitioned by invoice month.

    Late-arriving lines are appended to their invoice month without rewriting existing files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = AppendTable(
            spark, f"{folder}/lines", f"{_STORED_LINE_DDL}, month date", ["month"]
        )

    def _by_month(self, raw_lines: DataFrame) -> DataFrame:
        return cleaning.clean_lines(raw_lines).withColumn(
            "month", to_month_start("invoice_date")
        )

    def load_history(self, raw_lines: DataFrame) -> None:
        """Backfill the clean historical lines, unless an earlier run already loaded them."""
        if not self.has_history:
            lines = self._by_month(raw_lines).withColumn(
                "message_id", lit(None).cast("long")
            )
            # Each task sorts its entire output, so range-partition to bound the data per task.
            range_keys = "invoice_date", "invoice_no", "stock_code"
            self.table.append(
                lines.repartitionByRange(
                    estimate_tasks_for_table(raw_lines), *range_keys
                ),
                HISTORY_BATCH,
            )
            self.mark_history()

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Append the clean lines from new messages."""
        self.table.append_new(self._by_month(messages), ["message_id"], batch_id)

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy("month")
            .agg(
                count_if(isnull("message_id")).alias("history_lines"),
                count("message_id").alias("feed_lines"),
                count_distinct("invoice_no").alias("orders"),
                F.sum("sales").alias("sales"),
            )
        )
