"""Test that task size stays bounded as input grows and that no unnecessary rows are shuffled."""

import uuid
from contextlib import contextmanager

import pytest

from tests.compare import assert_same_rows
from tillbook.jobs.star_schema import StarSchema
from tillbook.models import recommendations
from tillbook.operators import audits, markets, retention, rfm, tasks
from tillbook.operators.cleaning import clean_lines
from tillbook.operators.joins import fits_broadcast
from tillbook.sources.exports import read_export, write_export
from tillbook.sources.scratch import materialize
from tillbook.streaming.lines import MonthlyLines

NUM_LINES = 6_000
# Join size is estimated from a sample, which contains only about 60 of these lines.
SAMPLING_ERROR = 0.35


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_infos = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    # Stage info may be missing: long-running sessions evict skipped stages first.
    executed_ids = [
        stage.stageId for stage in stage_infos if stage and stage.numCompletedTasks
    ]
    stages += map(store.lastStageAttempt, executed_ids)


@pytest.fixture
def needed_tasks(spark, monkeypatch):
    """Lower ``ROWS_PER_TASK`` so ``NUM_LINES`` needs more tasks than the default parallelism."""
    rows_per_task = NUM_LINES // (spark.sparkContext.defaultParallelism + 16)
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", rows_per_task)
    return NUM_LINES // rows_per_task


def create_weekly_lines_df(session):
    """Create lines for 200 customers who each buy 5 products a week for 3 weeks.

    Each customer has a single invoice number, and every line appears twice.
    """
    lines = session.range(0, NUM_LINES, numPartitions=2).selectExpr(
        "string(id % 200) AS invoice_no",
        "string(id DIV 200 % 5) AS stock_code",
        "'MUG' AS description",
        "1L AS quantity",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(7 * int(id DIV 2000)) AS invoice_date",
        "CAST(2 AS DECIMAL(12, 4)) AS unit_price",
        "id % 200 AS customer_id",
        "'Peru' AS country",
    )
    return materialize(lines)


def min_large_shuffle_tasks(stages, min_rows=NUM_LINES // 2):
    """Return the minimum task count among stages that read at least ``min_rows`` shuffled rows."""
    return min(
        stage.numTasks() for stage in stages if stage.shuffleReadRecords() >= min_rows
    )


def test_task_count_scales_with_row_count(spark):
    assert tasks.estimate_task_count(spark, 0) == spark.sparkContext.defaultParallelism
    assert tasks.estimate_task_count(spark, 5_000 * tasks.ROWS_PER_TASK + 1) == 5_001


def test_recommendation_scores_are_aggregated_before_shuffle(
    spark, unusual_spark, monkeypatch
):
    """Check that individual score contributions are never shuffled.

    Customer 0 buys 80 products together three times. Every other customer has bought 40 of
    them, each of which contributes to the scores of all the other products.
    """
    monkeypatch.setattr(recommendations, "TILE_PLACES", 32)
    purchases_sql = """
        SELECT 0L AS customer_id, string(id DIV 80) AS invoice_no, string(10 + id % 80) stock_code
        FROM range(240)
        UNION ALL SELECT 1 + id DIV 40, NULL, string(10 + (id DIV 40 + id % 40) % 80)
        FROM range(80 * 40)"""
    expected = [
        (1 + start, str(10 + product), rank)
        for start in range(80)
        for rank, product in enumerate(
            sorted((start + n) % 80 for n in range(40, 80))[:10], 1
        )
    ]
    for session in (spark, unusual_spark):
        model = recommendations.Recommender(materialize(session.sql(purchases_sql)))
        recommendations_df = model.recommend()
        with stages_run(session) as stages:
            assert_same_rows(recommendations_df.collect(), expected)
        max_rows_per_customer = 50 if session is spark else 3 * 40 + 10
        assert (
            max(stage.shuffleWriteRecords() for stage in stages)
            <= 82 * max_rows_per_customer
        )


def test_invoice_audit_has_bounded_task_size(spark, needed_tasks):
    result_df = audits.find_inconsistent_invoices(create_weekly_lines_df(spark))
    with stages_run(spark) as stages:
        rows = [row[:5] for row in result_df.collect()]
    assert_same_rows(
        rows, [(str(invoice_no), 30, 1, 1, 3) for invoice_no in range(200)]
    )
    assert min_large_shuffle_tasks(stages, 200) >= needed_tasks


def test_top_products_aggregation_has_bounded_task_size(unusual_spark, needed_tasks):
    result_df = markets.top_products(clean_lines(create_weekly_lines_df(unusual_spark)))
    with stages_run(unusual_spark) as stages:
        rows = result_df.collect()
    assert_same_rows(
        rows, [("Peru", "High-Value", n + 1, str(n), 2_400, 200) for n in range(5)]
    )
    assert min_large_shuffle_tasks(stages) == pytest.approx(
        needed_tasks, rel=SAMPLING_ERROR
    )


def test_history_load_writes_fact_table_once(spark, tmp_path):
    warehouse = StarSchema(spark, str(tmp_path))
    history = create_weekly_lines_df(spark)
    with stages_run(spark) as stages:
        warehouse.load_history(history)
    assert warehouse.sales().groupBy("units", "sales").count().collect() == [
        (2, 4, NUM_LINES // 2)
    ]
    assert sum(stage.outputRecords() >= NUM_LINES // 2 for stage in stages) == 1


def test_partitioning_history_by_month_has_bounded_task_size(
    spark, needed_tasks, tmp_path
):
    job = MonthlyLines(spark, str(tmp_path))
    history = create_weekly_lines_df(spark)
    with stages_run(spark) as stages:
        job.load_history(history)
    assert job.result().drop("month").collect() == [(NUM_LINES, 0, 200, 2 * NUM_LINES)]
    assert (
        min(stage.numTasks() for stage in stages if stage.outputRecords())
        >= needed_tasks
    )


def test_duplicate_detection_has_bounded_task_size(spark, needed_tasks):
    result_df = audits.find_duplicate_lines(create_weekly_lines_df(spark))
    with stages_run(spark) as stages:
        assert [row[-2:] for row in result_df.collect()] == [(2, 2)] * (NUM_LINES // 2)
    assert min_large_shuffle_tasks(stages) >= needed_tasks


def test_labelled_line_export_has_bounded_task_size(
    unusual_spark, needed_tasks, tmp_path
):
    lines = clean_lines(create_weekly_lines_df(unusual_spark))
    labelled_df = rfm.label_lines(lines, rfm.build_labelled_customers(lines))
    with stages_run(unusual_spark) as stages:
        write_export(labelled_df, str(tmp_path), "lines")
    exported_df = read_export(unusual_spark, str(tmp_path), "lines", labelled_df.schema)
    assert [row[-2:] for row in exported_df.collect()] == [
        ("High-Value", "Active")
    ] * NUM_LINES
    assert min_large_shuffle_tasks(stages) == pytest.approx(
        needed_tasks, rel=SAMPLING_ERROR
    )


def test_export_avoids_shuffling_lines_when_packed_labels_fit(spark, tmp_path):
    low_threshold_spark = spark.newSession()
    low_threshold_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "500")
    lines = clean_lines(create_weekly_lines_df(low_threshold_spark))
    customers = rfm.build_labelled_customers(lines)
    assert not fits_broadcast(customers.select("customer_id", *rfm.LABELS))
    with stages_run(low_threshold_spark) as stages:
        labelled_df = rfm.label_lines(lines, customers)
        write_export(labelled_df, str(tmp_path), "lines")
    exported_df = read_export(
        low_threshold_spark, str(tmp_path), "lines", labelled_df.schema
    )
    assert [row[-2:] for row in exported_df.collect()] == [
        ("High-Value", "Active")
    ] * NUM_LINES
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 200


def test_reorder_reminders_use_one_shuffle_with_bounded_task_size(spark, needed_tasks):
    result_df = retention.reorder_reminders(clean_lines(create_weekly_lines_df(spark)))
    with stages_run(spark) as stages:
        assert [(row.purchases, row.usual_gap) for row in result_df.collect()] == [
            (3, 7)
        ] * 1_000
    assert sum(stage.shuffleReadRecords() >= 1_000 for stage in stages) == 1
    assert min_large_shuffle_tasks(stages) >= needed_tasks
