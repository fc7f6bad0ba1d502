"""Collect Spark input and shuffle metrics for a block of code."""

from collections import Counter
from contextlib import contextmanager
from uuid import uuid4


@contextmanager
def work_done(spark):
    """Yield a Counter populated on exit with `read`, `shuffled`, `shuffled_bytes` and `jobs`.

    `largest_result` is the highest per-stage average of result bytes sent to the driver per task.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = list(map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    retained_stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    # In long sessions, Spark evicts skipped stages from the status store first. They contribute
    # no metrics, but every other stage must still be present.
    for job in jobs:
        assert (
            len(set(job.stageIds) - retained_stages)
            <= store.job(job.jobId).numSkippedStages()
        )
    for stage in map(store.lastStageAttempt, retained_stages):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
        avg_result_bytes = stage.resultSize() // max(stage.numTasks(), 1)
        metrics["largest_result"] = max(metrics["largest_result"], avg_result_bytes)
    metrics["jobs"] = len(jobs)
