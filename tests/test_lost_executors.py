"""Tests that job results are unchanged when Spark loses shuffle output and recomputes stages."""

from contextlib import contextmanager
from threading import Event, Thread

from opslake import duckdb_sql
from opslake.cli import get_export_jobs
from tests.comparison import assert_matches_sql

# These jobs assign row numbers, look up rows by position, or count rows while writing.
ORDER_SENSITIVE_JOBS = (
    "identity_append",
    "column_histogram",
    "sustained_counter_runs",
    "covering_index_lookup",
    "point_in_time_restore",
    "stream_activity_groups",
)


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle output once during each Spark job.

    Yields a function that returns the number of retried stages.
    """
    sc = spark.sparkContext
    stop_event = Event()
    seen_job_ids = set()
    status_tracker = sc.statusTracker()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def inject_shuffle_loss():
        while not stop_event.wait(0.005):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids.update(new_job_ids)
                map_output_tracker.removeOutputsOnExecutor(
                    sc.getConf().get("spark.executor.id")
                )

    def count_retried_stages():
        stage_ids = [
            stage_id
            for job in map(status_tracker.getJobInfo, seen_job_ids)
            if job
            for stage_id in job.stageIds
        ]
        return sum(
            info.currentAttemptId > 0
            for info in map(status_tracker.getStageInfo, stage_ids)
            if info
        )

    fault_injector = Thread(target=inject_shuffle_loss)
    fault_injector.start()
    try:
        yield count_retried_stages
    finally:
        stop_event.set()
        fault_injector.join()


def test_results_are_unchanged_after_stage_retries(
    spark, scrambled_data, many_partitions
):
    with losing_shuffle_output(spark) as count_retried_stages:
        for name in ORDER_SENSITIVE_JOBS:
            result_df = get_export_jobs()[name](spark, scrambled_data)
            assert_matches_sql(result_df, duckdb_sql.statements()[name], scrambled_data)
    assert count_retried_stages() > 0
