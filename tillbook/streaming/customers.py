"""Incrementally update customer totals from the feed without rereading the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillbook.functions.measures import total
from tillbook.operators import rfm
from tillbook.operators.cleaning import clean_lines, drop_nulls
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import write_table
from tillbook.streaming.job import StreamingJob
from tillbook.streaming.lines import MessageLog
from tillbook.streaming.sinks import HISTORY_BATCH, UpsertTable

CUSTOMER_TOTALS_COLUMNS = ("customer_id", "last_purchase", *rfm.MEASURES)
LABELLED_TABLE = "labelled_customers"


class CustomerTotals(StreamingJob):
    """Maintain each customer's last purchase, order count and spend, including all late lines.

    Each batch upserts the customers it changed. Recency and labels depend on all customers, so
    they are computed on demand from the stored totals. Totals and orders are hash-partitioned by
    customer into ``buckets``, and a batch reads only the buckets that contain its customers.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        super().__init__(spark, folder)
        self.log, shard = MessageLog(spark, folder), self.customer_shard(buckets)
        self.orders = UpsertTable(
            spark,
            f"{folder}/orders",
            "customer_id long, invoice_no string",
            ["customer_id", "invoice_no"],
            shard,
        )
        self.totals = UpsertTable(
            spark,
            f"{folder}/customers",
            "customer_id long, last_purchase timestamp_ntz, frequency long, monetary decimal(38,4)",
            ["customer_id"],
            shard,
        )

    def load_history(self, raw_lines: DataFrame) -> None:
        """Initialize the totals from the history, unless a previous run has already done so."""
        if not self.has_history:
            self._add(clean_lines(raw_lines), HISTORY_BATCH)
            self.mark_history()

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Upsert the totals of the customers in this batch."""
        self._add(self.log.admit(clean_lines(messages), batch_id), batch_id)

    def _add(self, lines: DataFrame, batch_id: int) -> None:
        new_orders = self.orders.insert_new(drop_nulls(lines, "invoice_no"), batch_id)
        updated_totals = (
            self.totals.read(before=batch_id, only=lines.select("customer_id"))
            .unionByName(rfm.aggregate_customer_spend(lines), allowMissingColumns=True)
            .unionByName(
                new_orders.withColumn("frequency", lit(1)), allowMissingColumns=True
            )
            .groupBy("customer_id")
            .agg(
                F.max("last_purchase").alias("last_purchase"),
                total("frequency").alias("frequency"),
                F.sum("monetary").alias("monetary"),
            )
        )
        self.totals.upsert(updated_totals, batch_id)

    def result(self) -> DataFrame:
        totals_with_recency = rfm.with_recency(materialize(self.totals.read()))
        return rfm.with_status(totals_with_recency).select(
            *CUSTOMER_TOTALS_COLUMNS, "status"
        )

    def relabel(self) -> DataFrame:
        """Recompute all customers' recency and labels; overwrite and return the labelled table."""
        labelled = rfm.with_labels(materialize(self.totals.read()))
        return write_table(
            labelled.select(*CUSTOMER_TOTALS_COLUMNS, *rfm.LABELS),
            self.folder,
            LABELLED_TABLE,
        )
