"""Test that streaming matches batch despite duplicates, out-of-order data, restarts and replays."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.shops import to_arrow_table, timestamp_at, make_line, make_message, raw_lines
from tillbook import schema
from tillbook.plans import live
from tillbook.sources import tables
from tillbook.streaming.alerts import ChurnAlerts, QuickCancellations
from tillbook.streaming.customers import CustomerTotals
from tillbook.streaming.feed import read_feed
from tillbook.streaming.kpis import (
    LabelSales,
    MonthlyCards,
    PeriodKpis,
    RollingTopProducts,
)
from tillbook.streaming.lines import FeedLanding, MonthlyLines
from tillbook.streaming.sinks import UpsertTable

ORDER_INDEPENDENT_SQL = {
    FeedLanding: live.LIVE_FEED_LANDING_SQL,
    MonthlyLines: live.MONTHLY_LINES_MERGE_SQL,
    MonthlyCards: live.LIVE_MONTHLY_CARDS_SQL,
    LabelSales: live.LIVE_LABEL_SALES_SQL,
    CustomerTotals: f"SELECT * EXCLUDE (is_top_20) FROM ({live.CUSTOMER_RFM_UPSERT_SQL})",
    PeriodKpis: f"SELECT * REPLACE (day::TIMESTAMP AS day) FROM ({live.LIVE_DAILY_KPIS_SQL})",
    RollingTopProducts: live.LIVE_TOP_PRODUCTS_SQL,
    QuickCancellations: live.LIVE_QUICK_CANCELLATIONS_SQL,
}
ORDER_DEPENDENT_SQL = {ChurnAlerts: live.LIVE_CHURN_ALERTS_SQL}
SQL_BY_JOB = ORDER_INDEPENDENT_SQL | ORDER_DEPENDENT_SQL


def process_messages(job, messages):
    """Write the messages to the job's input directory and process all available data."""
    input_dir = Path(job.folder, "inbox")
    input_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    pq.write_table(
        to_arrow_table(messages, schema.LINE_FEED_SCHEMA),
        input_dir / f"{file_index}.parquet",
    )
    job.catch_up(read_feed(job.spark, str(input_dir)))


def delete_checkpoint_commit(job_dir, batch_id):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    commits = list(Path(job_dir).glob(f"checkpoints/*/commits/*{batch_id}*"))
    assert commits
    for commit in commits:
        commit.unlink()


def split_into_batches(messages, in_order):
    """Split messages into four batches, mid-invoice and mid-day, adding redeliveries to each."""
    rng = random.Random(8)
    queue = rng.sample(messages, len(messages))
    if in_order:
        queue.sort(key=lambda message: message["sent_at"])
    offsets = [0, len(queue) // 7, len(queue) // 3, 3 * len(queue) // 4, len(queue)]
    return [
        queue[start:end] + rng.sample(queue[:end], 30)
        for start, end in zip(offsets, offsets[1:])
    ]


@pytest.fixture(scope="module")
def outcomes(spark, awkward_rows, awkward_shop, tmp_path_factory):
    def run_job(job_cls, job_dir):
        for batch_id, batch in enumerate(
            split_into_batches(
                awkward_rows["line_feed"], job_cls in ORDER_DEPENDENT_SQL
            )
        ):
            job = job_cls(spark, job_dir)
            if hasattr(job, "load_history"):
                job.load_history(tables.invoice_lines(spark, awkward_shop))
            process_messages(job, batch)
            if batch_id in (0, 2):
                delete_checkpoint_commit(job_dir, batch_id)
        if job_cls is ChurnAlerts:
            job.close()
        return job.result().collect()

    with ThreadPoolExecutor(len(SQL_BY_JOB)) as pool:
        yield {
            job_cls: pool.submit(run_job, job_cls, str(tmp_path_factory.mktemp("job")))
            for job_cls in SQL_BY_JOB
        }


@pytest.mark.parametrize("kind", SQL_BY_JOB)
def test_streaming_matches_batch_despite_unreliable_delivery(
    kind, outcomes, awkward_shop
):
    _, expected = run_sql(SQL_BY_JOB[kind], awkward_shop)
    assert expected
    assert_same_rows(outcomes[kind].result(), expected)


def test_daily_kpis_update_immediately_and_quarantine_late_or_invalid_dates(
    spark, tmp_path
):
    job = PeriodKpis(spark, str(tmp_path))
    process_messages(
        job,
        [
            make_message(1, 0, 7, 0, 5),
            make_message(2, 0, 7, -2),
            make_message(3, 0, 7, 9),
        ],
    )
    assert job.result().collect() == [(timestamp_at(-0.5), 5, 1, 5.0)]
    process_messages(
        job,
        [
            make_message(4, 1, 7, 0, 3),
            make_message(5, 1, 7, None),
            make_message(2, 0, 7, -2),
        ],
    )
    assert job.result().collect() == [(timestamp_at(-0.5), 8, 1, 8.0)]
    for quarantine_df in (job.set_aside(), spark.read.parquet(f"{tmp_path}/set_aside")):
        rejected = sorted(quarantine_df.select("message_id", "reason").collect())
        assert rejected == [(2, "late"), (3, "future_dated"), (5, "undated")]


def get_stage_metrics(spark, metric):
    """Return the given metric for up to 150 recorded stages, keyed by stage ID."""
    scala_sc = spark.sparkContext._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        scala_sc.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(150)
    )
    stages = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
    return {stage.stageId(): getattr(stage, metric)() for stage in stages}


def measure_stage_metric(spark, metric, action):
    """Run ``action`` and return the sum of the metric over the stages it triggers."""
    last_stage_id = max(get_stage_metrics(spark, metric), default=-1)
    action()
    return sum(
        value
        for stage_id, value in get_stage_metrics(spark, metric).items()
        if stage_id > last_stage_id
    )


@pytest.mark.parametrize("kind", [PeriodKpis, RollingTopProducts, QuickCancellations])
def test_duplicate_messages_are_read_once_and_deduplicated_before_shuffle(
    spark, tmp_path, kind
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    messages = [make_message(1, 0, 7, 0, 5)] * 30_000 + [
        make_message(2, 0, 7, 0, 5, quantity=-1)
    ]
    pq.write_table(to_arrow_table(messages, schema.LINE_FEED_SCHEMA), input_dir / "0")
    job = kind(spark, str(tmp_path))

    def run_query():
        query = job.start(read_feed(spark, str(input_dir)), availableNow=True)
        query.awaitTermination()
        assert query.lastProgress.numInputRows == len(messages)

    assert 0 < measure_stage_metric(spark, "shuffleWriteRecords", run_query) < 100
    assert {5 in tuple(row) for row in job.result().collect()} == {True}


def create_batch_df(spark, messages):
    return spark.createDataFrame(
        to_arrow_table(messages, schema.LINE_FEED_SCHEMA), schema.LINE_FEED_SCHEMA
    )


def test_late_line_updates_only_its_month_and_the_next(spark, tmp_path):
    job = MonthlyCards(spark, str(tmp_path))
    job.apply(
        create_batch_df(
            spark, [make_message(day, day, 7, day, 10) for day in (0, 10, 40, 70)]
        ),
        0,
    )
    job.apply(create_batch_df(spark, [make_message(99, 80, 7, 11, 10)]), 1)
    updated_df = spark.read.parquet(f"{tmp_path}/cards/batch=1").select(
        "month", "growth_pct"
    )
    assert sorted(updated_df.collect()) == [
        (date(2023, 2, 1), 100),
        (date(2023, 3, 1), -50),
    ]


def test_merge_is_idempotent_and_preserves_other_month_partitions(spark, tmp_path):
    job = MonthlyLines(spark, str(tmp_path))
    job.load_history(
        raw_lines(spark, [make_line(1, 0), make_line(1, 0), make_line(1, 40)])
    )
    march_files = sorted(tmp_path.glob("lines/month=2023-03-01/**/*"))
    batch_df = create_batch_df(
        spark, [make_message(1, 90, 1, 0), make_message(2, 90, 1, None)]
    )
    for batch_id in (0, 0, 1):
        job.apply(batch_df, batch_id)
    assert sorted(tmp_path.glob("lines/month=2023-03-01/**/*")) == march_files
    expected = [
        (date(2023, 1, 1), 2, 1, 1, 3),
        (date(2023, 3, 1), 1, 0, 1, 1),
        (None, 0, 1, 1, 1),
    ]
    assert_same_rows(job.result().collect(), expected)


def test_recency_increases_without_republishing_unchanged_customers(spark, tmp_path):
    job = CustomerTotals(spark, str(tmp_path))
    job.load_history(
        raw_lines(spark, [make_line(1, 0, 9), make_line(2, 0, 1, invoice_no="A")])
    )
    job.apply(
        create_batch_df(spark, [make_message(1, 200, 2, 200, 20, invoice_no="A")]), 0
    )
    published_df = spark.read.parquet(f"{tmp_path}/customers/batch=0").drop("shard")
    assert published_df.collect() == [(2, timestamp_at(200), 1, 21)]
    assert sorted(job.relabel().collect()) == [
        (1, timestamp_at(0), 201, 1, 9, "Standard", "Churned"),
        (2, timestamp_at(200), 1, 1, 21, "High-Value", "Active"),
    ]


@pytest.mark.parametrize("kind", [CustomerTotals, ChurnAlerts])
def test_small_batch_avoids_full_history_scan(spark, tmp_path, kind):
    num_customers = 100_000
    history = spark.range(num_customers).selectExpr(
        "id AS customer_id",
        "string(id) AS invoice_no",
        f"TIMESTAMP_NTZ '{timestamp_at(0)}' - make_dt_interval(0, 0, int(5 * id)) AS invoice_date",
        "1L AS quantity",
        "CAST(1 AS DECIMAL(12, 4)) AS unit_price",
    )
    kind(spark, str(tmp_path), buckets=64).load_history(history)
    with pytest.raises(ValueError, match="64 buckets"):
        kind(spark, str(tmp_path), buckets=8)

    job = kind(spark, str(tmp_path))
    batch = [
        make_message(1, 2, 3, 2, invoice_no=""),
        make_message(2, 2, 99_000, 2, invoice_no="~"),
    ]
    records_read = measure_stage_metric(
        spark, "inputRecords", lambda: job.apply(create_batch_df(spark, batch), 0)
    )
    assert 0 < records_read < 0.12 * num_customers


def test_rejected_lines_are_quarantined(spark, tmp_path):
    job = FeedLanding(spark, str(tmp_path))
    job.apply(
        create_batch_df(
            spark,
            [make_message(1, 0), make_message(2, 0, None), make_message(3, 0, price=0)],
        ),
        0,
    )
    assert [row.message_id for row in job.clean_lines().collect()] == [1]
    rejected = sorted(job.quarantine().select("message_id", "outcome").collect())
    assert rejected == [(2, "no_customer"), (3, "bad_price")]


def test_churn_alerts_wait_for_late_data(spark, tmp_path):
    job = ChurnAlerts(spark, str(tmp_path))
    job.load_history(
        raw_lines(spark, [make_line(1, 0), make_line(2, 0), make_line(3, -10)])
    )
    job.apply(create_batch_df(spark, [make_message(1, 180.5, 9, 180.5)]), 0)
    assert job.result().collect() == [
        (3, "churned", timestamp_at(170), timestamp_at(-10))
    ]

    job.close()
    assert job.result().count() == 3
    assert spark.read.parquet(f"{tmp_path}/alerts").count() == 1
    job.apply(
        create_batch_df(
            spark, [make_message(2, 181, 1, 180), make_message(3, 190, 3, 190)]
        ),
        1,
    )
    job.close()
    assert sorted(job.result().collect()) == [
        (2, "churned", timestamp_at(180), timestamp_at(0)),
        (3, "churned", timestamp_at(170), timestamp_at(-10)),
        (3, "returned", timestamp_at(190), timestamp_at(-10)),
    ]


@pytest.mark.parametrize("shard", [None, "key % 2"])
def test_upsert_table_compacts_batches_and_ignores_uncommitted_writes(
    spark, tmp_path, shard
):
    def get_batch_dirs(df):
        return {
            re.search(r"(_compacted/)?batch=[-\d]+", path)[0]
            for path in df.inputFiles()
        }

    table = UpsertTable(
        spark, str(tmp_path), "key long, value long", ["key"], shard, fan_in=2
    )
    for batch_id in range(-1, 7):
        table.upsert(
            spark.sql(f"SELECT {batch_id % 4} AS key, {batch_id} AS value"), batch_id
        )
    assert sorted(table.read().collect()) == [(0, 4), (1, 5), (2, 6), (3, 3)]
    compacted_dirs = {"_compacted/batch=3", "_compacted/batch=5"}
    assert get_batch_dirs(table.read()) == {"batch=-1", *compacted_dirs, "batch=6"}
    assert sorted(table.read(before=2).collect()) == [(0, 0), (1, 1), (3, -1)]
    assert table.read(only=spark.sql("SELECT 1L AS key")).collect() == [(1, 5)]
    for uncommitted_dir in ("batch=6", "_compacted/batch=5"):
        (tmp_path / uncommitted_dir / "_SUCCESS").unlink()
    assert sorted(table.read().collect()) == [(0, 4), (1, 1), (2, 2), (3, 3)]
