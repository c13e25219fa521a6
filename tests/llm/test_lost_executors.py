"""Results must not change when shuffle files are lost and Spark reruns the map tasks."""

import threading
from contextlib import contextmanager

import corpus_pipeline
from tests.compare import assert_same_rows


@contextmanager
def losing_shuffle_files(spark):
    """Simulate worker loss by reporting the session's only host as removed once per job.

    Yields a list that is populated on exit with the ids of the stages Spark retried.
    """
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = sc.env().blockManager().blockManagerId().host()
    affected_job_ids = set()
    retried_stage_ids = []
    stop_event = threading.Event()

    def inject_worker_loss():
        while not stop_event.wait(0.01):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                sc.dagScheduler().workerRemoved("worker", host, "lost for the test")

    injector_thread = threading.Thread(target=inject_worker_loss)
    injector_thread.start()
    try:
        yield retried_stage_ids
    finally:
        stop_event.set()
        injector_thread.join()
    jobs = filter(None, map(tracker.getJobInfo, affected_job_ids))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    retried_stage_ids += [stage.stageId for stage in stages if stage.currentAttemptId]


def test_pipeline_output_is_unchanged_after_shuffle_file_loss(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    baseline = corpus_pipeline.run(spark, data_dir).drop("packed_ids").collect()
    with losing_shuffle_files(spark) as retried_stage_ids:
        recovered = corpus_pipeline.run(spark, data_dir).drop("packed_ids").collect()
    assert retried_stage_ids and baseline
    assert_same_rows(recovered, baseline)
