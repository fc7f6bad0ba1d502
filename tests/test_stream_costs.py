"""Tests that micro-batch reads scale with batch size, not history, without losing late data."""

import re
from collections import Counter
from statistics import median

import pytest
from pyspark.sql.types import StructType

from opslake.defaults import PEOPLE_KEY
from opslake.sources.exports import read_export, stream_export
from opslake.sources.schemas import ERROR_LOG, EVENTS, PEOPLE_LOG, SERVERS, SESSIONS
from opslake.sources.tables import Table
from opslake.streaming.activity import ActivityGroups, SessionContext
from opslake.streaming.alerts import AlertThrottle
from opslake.streaming.bounded_activity import BoundedActivityGroups
from opslake.streaming.replicas import Article, Distributor, Replica
from opslake.streaming.runner import UNTIL_IDLE
from opslake.streaming.sightings import SessionSampleHistory
from opslake.streaming.sinks import MAX_PARTS_SETTING
from tests.background import run_cases
from tests.comparison import assert_rows, collect_rows
from tests.datasets import (
    at,
    append_export_file,
    create_export_df,
    create_people_df,
    record,
)
from tests.work_done import work_done

BATCHES = 12
# Low enough that each of a stream's tables is compacted several times.
MAX_PARTS = 4
ROWS = 20


def rows_read_by_batch(spark, query):
    """Poll a query until it terminates and return the rows read from files per micro-batch."""
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    row_counts = Counter()
    seen_job_ids = set()
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(2)
        jobs = map(
            tracker.getJobInfo,
            set(tracker.getJobIdsForGroup(query.runId)) - seen_job_ids,
        )
        for job in (
            job for job in jobs if job.status == "SUCCEEDED" and len(job.stageIds)
        ):
            seen_job_ids.add(job.jobId)
            stage = store.lastStageAttempt(max(job.stageIds))
            if batch_match := re.search(r"batch = (\d+)", str(stage.description())):
                row_counts[int(batch_match[1])] += stage.inputRecords()
    return row_counts


def replicate(spark, folder):
    """Replicate transactions that commit in the next batch; the first transaction commits last."""
    for batch in range(BATCHES):
        changes = [
            record(batch * 100 + n, batch, "U", n, f"v{batch}") for n in range(ROWS)
        ]
        extra = (
            record(99, 0, "I", 99, "late")
            if batch == 0
            else record(-batch, batch - 1, "C")
        )
        append_export_file(folder, PEOPLE_LOG, changes + [extra] * (batch != 1))
    append_export_file(folder, PEOPLE_LOG, [record(-1, 0, "C")])
    article = Article(StructType.fromDDL(PEOPLE_LOG.schema), PEOPLE_KEY)
    distributor = Distributor(spark, folder / "hub", article)
    replica = Replica(spark, folder / "east", article)
    replica.initialize(create_people_df(spark, *[(None, "stays")] * 100))
    query = distributor.start(
        stream_export(spark, folder, PEOPLE_LOG, 1), [replica], UNTIL_IDLE
    )
    row_counts = rows_read_by_batch(spark, query)
    expected = (
        [(n, f"v{BATCHES - 2}") for n in range(ROWS)]
        + [(99, "late")]
        + [(None, "stays")] * 100
    )
    assert_rows(replica.read(), create_people_df(spark, *expected))
    assert replica.base.version().number > 2
    assert distributor.held.stored_rows() < 0.7 * BATCHES * ROWS
    return row_counts


def attach_context(spark, folder):
    """Enrich events for session 1 (sampled every minute) and session 2 (sampled a year ago)."""
    sample_times = [(1, minute) for minute in range(BATCHES * 60)] + [(2, -500_000)]
    samples = [
        dict(
            server_name="s",
            session_id=n,
            captured_at=at(minutes=minute),
            host_name=str(minute),
        )
        for n, minute in sample_times
    ]
    append_export_file(folder, SESSIONS, samples)
    minutes = [*range(0, BATCHES * 60, 60), 7]
    for minute in minutes:
        header = dict(server_name="s", ts=at(30, minutes=minute), event_name="e")
        events = [dict(header, event_id=3 * minute + n, session_id=n) for n in (1, 2)]
        append_export_file(folder, EVENTS, events)
    spark.conf.set("parquet.block.row.count.limit", "30")
    context = SessionContext(read_export(spark, folder, SESSIONS), str(folder / "work"))
    query = context.start(stream_export(spark, folder, EVENTS, 1), UNTIL_IDLE)
    row_counts = rows_read_by_batch(spark, query)
    expected_hosts = [*map(str, minutes), *["-500000"] * len(minutes)]
    assert_rows(context.read().select("host_name"), zip(expected_hosts))
    assert row_counts[BATCHES - 1] < len(samples) / 3
    return row_counts


def throttle_alerts(spark, folder):
    """Throttle alerts fired every 10 seconds to one per minute; the earliest alert arrives last."""
    seconds = [
        range(batch * 10 * ROWS, (batch + 1) * 10 * ROWS, 10)
        for batch in range(BATCHES)
    ]
    for times in (*seconds, [-30]):
        line = dict(server_name="s", kind=1, severity=17)
        append_export_file(
            folder, ERROR_LOG, [dict(line, line_id=time, ts=at(time)) for time in times]
        )
    alert = dict(
        name="severe", message_id=0, severity=17, enabled=1, delay_between_responses=60
    )
    throttle = AlertThrottle(
        create_export_df(spark, SERVERS, dict(alerts=[alert])), str(folder / "work")
    )
    query = throttle.start(stream_export(spark, folder, ERROR_LOG, 1), UNTIL_IDLE)
    row_counts = rows_read_by_batch(spark, query)
    expected = [
        (-30, 0),
        (30, 3),
        *((time, 5) for time in range(90, BATCHES * 10 * ROWS, 60)),
    ]
    assert_rows(throttle.read().select("line_id", "suppressed_before"), expected)
    return row_counts


STREAMS = {
    stream.__name__: stream for stream in (replicate, attach_context, throttle_alerts)
}


@pytest.fixture(scope="module")
def rows_read(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("costs")

    def run_stream(name):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "1")
        session.conf.set(MAX_PARTS_SETTING, MAX_PARTS)
        return STREAMS[name](session, base_dir / name)

    return run_cases(request, run_stream)


@pytest.mark.parametrize("name", STREAMS)
def test_rows_read_per_batch_do_not_grow_with_history(rows_read, name):
    row_counts = rows_read[name].result()
    early, late = (
        median(row_counts[i] for i in range(start, start + 4)) for start in (4, 8)
    )
    assert 0 < late <= 1.25 * early


def test_restart_reads_only_new_samples(spark, tmp_path):
    def append_and_refresh(*minutes):
        if minutes:
            samples = (
                dict(server_name="s", captured_at=at(minutes=minute))
                for minute in minutes
            )
            append_export_file(
                tmp_path, SESSIONS, [dict(sample, session_id=1) for sample in samples]
            )
        history = SessionSampleHistory(
            read_export(spark, tmp_path, SESSIONS), f"{tmp_path}/sightings"
        )
        with work_done(spark) as metrics:
            history.refresh()
        events = create_export_df(
            spark, EVENTS, *(dict(ts=at(minutes=minute)) for minute in (7.7, 9000))
        )
        return metrics["read"], set(
            collect_rows(history.holding_at(events, "ts"), "captured_at")
        )

    read_count, candidates = append_and_refresh(*range(2000))
    assert read_count >= 2000 and candidates == {(at(minutes=7),), (at(minutes=1999),)}
    assert append_and_refresh() == (1, candidates)
    read_count, candidates = append_and_refresh(7.5, 3000)
    assert read_count < 100 and candidates == {
        (at(minutes=minute),) for minute in (7, 7.5, 3000)
    }


def test_late_event_reprocesses_only_affected_alert(spark, tmp_path):
    alert = dict(
        name="severe", message_id=0, severity=17, enabled=1, delay_between_responses=1
    )
    servers = create_export_df(
        spark, SERVERS, *(dict(server_name=name, alerts=[alert]) for name in "ab")
    )
    for server, times in (("a", range(100, 5100)), ("b", [5]), ("b", [1])):
        line = dict(server_name=server, kind=1, severity=17)
        append_export_file(
            tmp_path,
            ERROR_LOG,
            [dict(line, line_id=time, ts=at(time)) for time in times],
        )
    throttle = AlertThrottle(servers, str(tmp_path / "work"))
    query = throttle.start(stream_export(spark, tmp_path, ERROR_LOG, 1), UNTIL_IDLE)
    assert 0 < rows_read_by_batch(spark, query)[2] < 500
    assert throttle.read().count() == 5002
    assert Table(spark, tmp_path / "work/progress").version().rows == 3


def test_event_time_state_stays_bounded_across_restart(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})

    def make_event(hour, seconds):
        action_xml = (
            f'<action name="attach_activity_id"><value>A{hour}-1</value></action>'
        )
        header = dict(event_id=hour * 1000 + seconds, server_name="s", event_name="e")
        return dict(
            header,
            ts=at(seconds, hours=hour),
            event_data=f"<event>{action_xml}</event>",
        )

    state_sizes = []
    for hours in (range(5), range(5, 10)):
        for hour in hours:
            # The event that merges two of an hour's bursts arrives an hour late and is duplicated.
            late = [make_event(hour - 1, 30)] * 2
            append_export_file(
                tmp_path,
                EVENTS,
                [*(make_event(hour, seconds) for seconds in (0, 60, 91)), *late],
            )
        bounded = BoundedActivityGroups(spark, str(tmp_path / "bounded"), "90 minutes")
        query = bounded.start(stream_export(spark, tmp_path, EVENTS, 1), UNTIL_IDLE)
        query.awaitTermination()
        state_sizes.append(
            sum(state.numRowsTotal for state in query.lastProgress.stateOperators)
        )
    exact = ActivityGroups(spark, str(tmp_path / "exact"))
    exact.start(stream_export(spark, tmp_path, EVENTS), UNTIL_IDLE).awaitTermination()
    assert_rows(bounded.read(), exact.read())
    assert 0 < state_sizes[0] == state_sizes[1] < bounded.final_bursts().count()
