"""Streaming alerts for customer churn, reactivation and quickly cancelled sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from tillbook import rules
from tillbook.functions.columns import alias_columns, single_row_df, explode_records
from tillbook.functions.dates import add_days, add_hours, to_day, epoch_seconds
from tillbook.operators.cleaning import clean_lines, drop_nulls, is_clean, is_paid
from tillbook.operators.joins import collect_literals, lookup_join
from tillbook.operators.ranking import first_per_group
from tillbook.operators.retention import merge_active_periods, aggregate_purchase_days
from tillbook.operators.returns import CUSTOMER_PRODUCT_KEY
from tillbook.sources.scratch import materialize
from tillbook.streaming import feed
from tillbook.streaming.job import StreamingJob
from tillbook.streaming.sinks import (
    HISTORY_BATCH,
    SHARD_DAYS,
    AppendTable,
    ScanRange,
    UpsertTable,
)

# Delay after an invoice timestamp beyond which no on-time line for it can be sent.
FINALIZATION_DELAY_HOURS = rules.ALLOWED_LATENESS_HOURS + 1
WEEK_SECONDS = 7 * 86_400


class ChurnAlerts(StreamingJob):
    """Emit 'churned' when inactivity reaches the churn threshold, and 'returned' when it ends.

    An alert is appended once no on-time line can invalidate it. Each customer's state holds the
    active periods (``spells``) that can still trigger an alert, hash-partitioned into ``buckets``.
    Pending alerts are scheduled in a calendar table and retracted if a purchase invalidates them.
    A batch reads only its buyers' buckets and its own time range of the calendar. Customers who
    never appear in the feed still get alerts. Messages must arrive in the order they were sent.
    """

    SPELL = "struct<first_at: timestamp_ntz, last_at: timestamp_ntz, next_at: timestamp_ntz>"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        churn_days: int = rules.CHURN_DAYS,
        buckets: int | None = None,
    ):
        super().__init__(spark, folder)
        self.churn_days = churn_days
        alert_schema = "customer_id long, alert string, alert_time timestamp_ntz, silent_since timestamp_ntz"
        self.alerts = AppendTable(spark, f"{folder}/alerts", alert_schema)
        self.provisional = AppendTable(
            spark, f"{folder}/provisional_alerts", alert_schema
        )
        self.customers = UpsertTable(
            spark,
            f"{folder}/customers",
            f"customer_id long, spells array<{self.SPELL}>",
            ["customer_id"],
            self.customer_shard(buckets),
        )
        self.calendar = UpsertTable(
            spark,
            f"{folder}/calendar",
            f"due_second long, {alert_schema}, stands boolean",
            ["due_second", "customer_id", "alert"],
            shard=f"floor(due_second / {WEEK_SECONDS})",
        )
        schema = (
            "batch_id long, alerted_until timestamp_ntz, latest_purchase timestamp_ntz"
        )
        self.progress = UpsertTable(spark, f"{folder}/progress", schema, keys=())

    def load_history(self, raw_lines: DataFrame) -> None:
        """Initialize state from each customer's last purchase. Alerts start after the latest."""
        if self.has_history:
            return
        last_at = F.max("invoice_date")
        null_ts = lit(None).cast("timestamp_ntz")
        by_customer = drop_nulls(clean_lines(raw_lines), "invoice_date").groupBy(
            "customer_id"
        )
        periods = by_customer.agg(
            *alias_columns(first_at=last_at, last_at=last_at, next_at=null_ts)
        )
        stored_periods = self._store(periods, periods.limit(0), null_ts, HISTORY_BATCH)
        latest = F.max("last_at")
        progress = alias_columns(
            batch_id=lit(HISTORY_BATCH), alerted_until=latest, latest_purchase=latest
        )
        self.progress.upsert(stored_periods.agg(*progress), HISTORY_BATCH)
        self.mark_history()

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Merge a batch's purchases into the active periods and append newly finalized alerts."""
        purchased_at = when(is_clean() & feed.is_on_time(), col("invoice_date"))
        events = materialize(
            messages.select(
                "sent_at", "customer_id", purchased_at.alias("invoice_date")
            )
        )
        since, until, latest = self._clock(events, batch_id)
        purchases = aggregate_purchase_days(events).drop("day")
        buyers = drop_nulls(events, "invoice_date").select("customer_id")
        existing_periods = materialize(
            _explode_spells(self.customers.read(before=batch_id, only=buyers))
        )
        is_finalized = coalesce(col("next_at") <= since, lit(False))
        periods = (
            existing_periods.filter(~is_finalized)
            .drop("next_at")
            .unionByName(purchases)
        )

        self._store(
            merge_active_periods(periods, self.churn_days),
            existing_periods,
            since,
            batch_id,
        )
        self.alerts.append(self._due(since, until, batch_id), batch_id)
        progress = dict(
            batch_id=lit(batch_id), alerted_until=until, latest_purchase=latest
        )
        self.progress.upsert(single_row_df(self.spark, **progress), batch_id)

    def close(self) -> None:
        """Flush pending alerts up to the latest purchase when the feed ends.

        They go to a separate provisional table because a resumed feed could invalidate them.
        """
        progress = self.progress.read()
        if last_batch := progress.select("batch_id").first():
            since, until = collect_literals(
                progress.select("alerted_until", "latest_purchase")
            ).values()
            batch_id = last_batch.batch_id
            self.provisional.append(self._due(since, until, batch_id), batch_id)

    def result(self) -> DataFrame:
        """Return final alerts, plus provisional ones if no batch has run since :meth:`close`."""
        last_batch_id = self.progress.read().select("batch_id").scalar()
        provisional_alerts = self.provisional.read().filter(
            col("batch") == last_batch_id
        )
        return self.alerts.read().union(provisional_alerts).drop("batch")

    def _clock(self, events: DataFrame, batch_id: int) -> tuple[Column, Column, Column]:
        """Return the bounds of the batch's alert window and the latest purchase time so far."""
        timestamps = self.progress.read(before=batch_id).unionByName(
            events.withColumnRenamed("invoice_date", "latest_purchase"),
            allowMissingColumns=True,
        )
        max_exprs = [
            F.max(name).alias(name)
            for name in ("alerted_until", "latest_purchase", "sent_at")
        ]
        since, latest, max_sent_at = collect_literals(
            timestamps.agg(*max_exprs)
        ).values()
        watermark = add_hours(max_sent_at, -FINALIZATION_DELAY_HOURS)
        cutoff = when(
            latest.isNotNull() & watermark.isNotNull(), least(latest, watermark)
        )
        return since, greatest(since, cutoff), latest

    def _alerts_of(self, periods: DataFrame) -> DataFrame:
        alert_times = {
            "churned": add_days("last_at", self.churn_days),
            "returned": col("next_at"),
        }
        exploded = explode_records(
            {"alert": lit(alert), "alert_time": ts} for alert, ts in alert_times.items()
        )
        alerts = periods.select(
            "customer_id", exploded, col("last_at").alias("silent_since")
        )
        return drop_nulls(alerts, "alert_time").withColumn(
            "due_second", _floor_epoch_seconds("alert_time")
        )

    def _store(
        self, periods: DataFrame, old_periods: DataFrame, since: Column, batch_id: int
    ) -> DataFrame:
        """Upsert and return ``periods``. Their pending alerts replace those of ``old_periods``."""
        # A customer's active periods are more than the churn threshold apart, so the list is small.
        period_list = collect_list(struct("first_at", "last_at", "next_at")).alias(
            "spells"
        )
        customers = periods.groupBy("customer_id").agg(period_list)
        stored_periods = _explode_spells(self.customers.upsert(customers, batch_id))
        entries = self._alerts_of(stored_periods).withColumn("stands", lit(True))
        entries = entries.union(
            self._alerts_of(old_periods).withColumn("stands", lit(False))
        )
        pending = entries.filter(_is_after(col("alert_time"), since))
        deduplicated = first_per_group(pending, [desc("stands")], self.calendar.keys)
        self.calendar.upsert(deduplicated, batch_id)
        return stored_periods

    def _due(self, since: Column, until: Column, batch_id: int) -> DataFrame:
        """Return the alerts in ``(since, until]`` that are still valid after the given batch."""
        low, high = single_row_df(
            self.spark,
            low=_floor_epoch_seconds(since),
            high=_floor_epoch_seconds(until),
        ).first()
        scan_range = None
        if low is not None:
            first_week, last_week = (second // WEEK_SECONDS for second in (low, high))
            scan_range = ScanRange(range(first_week, last_week + 1), low, high)
        valid_alerts = self.calendar.read(before=batch_id + 1, only=scan_range).filter(
            "stands"
        )
        return valid_alerts.filter(_is_between("alert_time", since, until))


def _floor_epoch_seconds(timestamp: Column | str) -> Column:
    return floor(epoch_seconds(timestamp)).cast("long")


def _explode_spells(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", inline("spells"))


def _is_after(timestamp: Column, lower_bound: Column) -> Column:
    """Check whether ``timestamp`` is after ``lower_bound``. A null bound means unbounded."""
    return lower_bound.isNull() | (timestamp > lower_bound)


def _is_between(time_col: str, since: Column, until: Column) -> Column:
    return _is_after(col(time_col), since) & (col(time_col) <= until)


class QuickCancellations(StreamingJob):
    """Match sales to cancellations for the same customer and product within 24 hours.

    On-time sales and cancellations are stored by day. Each batch matches its new rows against each
    other and against stored rows from the same and adjacent days, so either side may arrive first.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.dealings = UpsertTable(
            spark,
            f"{folder}/dealings",
            "day int, message_id long, customer_id long, stock_code string,"
            " invoice_date timestamp_ntz, quantity long, unit_price decimal(12,4)",
            ["day", "message_id"],
            shard=f"day DIV {SHARD_DAYS}",
        )
        self.pairs = AppendTable(
            spark,
            f"{folder}/pairs",
            "sale_id long, cancel_id long, customer_id long, stock_code string,"
            " cancelled_sales decimal(33,4)",
        )

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Append the sale-cancellation pairs in which at least one side is new in this batch."""
        is_sale_or_cancellation = is_paid() | (col("quantity") < 0)
        lines = drop_nulls(messages, *CUSTOMER_PRODUCT_KEY).filter(
            feed.is_on_time() & is_sale_or_cancellation
        )
        dated_lines = lines.withColumn("day", unix_date(to_day("invoice_date")))
        new_lines = self.dealings.insert_new(
            materialize(dated_lines[self.dealings.columns]), batch_id
        )
        lookup_keys = new_lines.selectExpr(
            "explode(sequence(day - 1, day + 1)) AS day", *CUSTOMER_PRODUCT_KEY
        )
        existing_lines = self.dealings.read(before=batch_id, only=lookup_keys)
        all_lines = new_lines.withColumn("is_new", lit(True)).union(
            existing_lines.withColumn("_", lit(False))
        )

        # Cancellations are far rarer, so replicate them for each (day, is_new) key they can match.
        cancellations = (
            all_lines.filter("quantity < 0")
            .withColumn("day", expr("explode(array(day, day - 1))"))
            .withColumn(
                "is_new", expr("explode(IF(is_new, array(true, false), array(true)))")
            )
            .selectExpr(
                *CUSTOMER_PRODUCT_KEY,
                "day",
                "is_new",
                "(message_id, invoice_date, quantity) AS cancel",
            )
        )
        candidate_pairs = lookup_join(
            all_lines.filter("quantity > 0"),
            materialize(cancellations),
            [*CUSTOMER_PRODUCT_KEY, "day", "is_new"],
        )
        is_within_window = col("cancel.invoice_date").between(
            col("invoice_date"), add_hours("invoice_date", 24)
        )
        pairs = candidate_pairs.filter(is_within_window).selectExpr(
            "message_id AS sale_id",
            "cancel.message_id AS cancel_id",
            *CUSTOMER_PRODUCT_KEY,
            "-greatest(-quantity, cancel.quantity) * unit_price AS cancelled_sales",
        )
        self.pairs.append(pairs, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read().drop("batch")
