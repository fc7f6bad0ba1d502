"""Tests that streaming results are independent of arrival order, batching, restarts and crashes."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from opslake import duckdb_sql
from opslake.cli import get_export_jobs
from opslake.defaults import PEOPLE_KEY
from opslake.errors import AlreadyExistsError, NotFoundError, OpslakeError, SchemaError
from opslake.operators.compare import net_surplus
from opslake.sources.exports import export_path, stream_export
from opslake.sources.journal import Journal
from opslake.sources.schemas import (
    ERROR_LOG,
    EVENTS,
    PEOPLE,
    PEOPLE_LOG,
    SERVERS,
    SESSIONS,
)
from opslake.streaming import jobs
from opslake.streaming.activity import ActivityRates
from opslake.streaming.captures import Capture, EventRule, select_events
from opslake.streaming.log_shipping import LogShipping
from opslake.streaming.replicas import Article, Distributor, Replica
from opslake.streaming.ring_buffer import RingBuffers
from opslake.streaming.runner import UNTIL_IDLE, Pacing
from opslake.streaming.sinks import MAX_PARTS_SETTING, BatchTable
from tests.background import run_cases
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.datasets import (
    at,
    append_export_file,
    create_export_df,
    create_people_df,
    record,
    create_df,
)

STREAM_JOBS = [
    name for name, job in get_export_jobs().items() if job.__module__ == jobs.__name__
]


def make_event(event_id, seconds, name="rpc_completed", document=None, **fields):
    fields_xml = "".join(
        f'<data name="{key}"><value>{value}</value></data>'
        for key, value in fields.items()
    )
    return dict(
        event_id=event_id,
        server_name="s",
        ts=at(seconds),
        event_name=name,
        session_id=51,
        event_data=f"<event>{fields_xml}</event>" if document is None else document,
    )


def error(line_id, seconds):
    return dict(line_id=line_id, server_name="s", ts=at(seconds), kind=1, severity=17)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that appends input rows and resumes a job from its checkpoint."""

    def append_and_run(job, export, rows, **options):
        append_export_file(tmp_path, export, rows)
        return job(spark, str(tmp_path), work_dir=str(tmp_path / "work"), **options)

    return append_and_run


@pytest.fixture(scope="module")
def after_three_runs(request, spark, scrambled_data, tmp_path_factory):
    """Return each job's result and data folder after three runs on random 50% input samples."""
    base_dir = tmp_path_factory.mktemp("arrivals")

    def run_incrementally(name):
        folder = base_dir / name
        for export in (SERVERS, SESSIONS, PEOPLE):
            append_export_file(
                folder, export, pq.read_table(export_path(scrambled_data, export))
            )
        for seed in range(3):
            for export in (EVENTS, ERROR_LOG, PEOPLE_LOG):
                table = pq.read_table(export_path(scrambled_data, export))
                indices = random.Random(seed).sample(
                    range(table.num_rows), table.num_rows // 2
                )
                append_export_file(folder, export, table.take(indices))
            options = (
                {"lateness": "60 days"} if name == "bounded_activity_groups" else {}
            )
            result = get_export_jobs()[name](
                spark, str(folder), work_dir=f"{folder}/work", **options
            )
        return result, str(folder)

    return run_cases(request, run_incrementally)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_out_of_order_input_across_runs_matches_reference_sql(after_three_runs, name):
    result, data_dir = after_three_runs[name].result()
    assert not result.isEmpty()
    assert_matches_sql(result, duckdb_sql.statements()[name], data_dir)


@pytest.mark.parametrize(
    "name", ["stream_activity_rates", "stream_alert_throttle", "log_shipping"]
)
def test_recovers_from_crash_after_each_write(
    spark, small_data, tmp_path, monkeypatch, name
):
    """Crash each attempt after its first table write and retry until no writes remain."""
    original_add = Journal.add

    def add_and_crash(journal, entry, number=None):
        original_add(journal, entry, number)
        if "batch_id" in entry.get("notes", {}):
            raise OSError("power cut")

    monkeypatch.setattr(Journal, "add", add_and_crash)
    for export in (SERVERS, PEOPLE):
        append_export_file(
            tmp_path, export, pq.read_table(export_path(small_data, export))
        )
    for offset in range(2):
        for export in (EVENTS, ERROR_LOG, PEOPLE_LOG):
            append_export_file(
                tmp_path,
                export,
                pq.read_table(export_path(small_data, export))[offset::2],
            )
        for crash_count in count():
            try:
                result = get_export_jobs()[name](
                    spark, str(tmp_path), work_dir=str(tmp_path / "work")
                )
                break
            except StreamingQueryException as exc:
                assert "power cut" in str(exc) and crash_count < 5
        assert crash_count >= 2
    assert_matches_sql(result, duckdb_sql.statements()[name], str(tmp_path))


def test_missing_export_raises_not_found(spark, tmp_path):
    with pytest.raises(NotFoundError):
        jobs.stream_recent_events(spark, str(tmp_path))


def test_late_file_is_processed_regardless_of_modification_time(spark, run, tmp_path):
    run(jobs.stream_recent_events, EVENTS, [make_event(1, 0)])
    late_file = append_export_file(tmp_path, EVENTS, [make_event(2, 0)])
    os.utime(f"{export_path(tmp_path, EVENTS)}/{late_file}", (1, 1))
    assert_rows(
        run(jobs.stream_recent_events, EVENTS, []).select("event_id"), zip([1, 2])
    )


def test_sink_compacts_small_parts_and_ignores_replayed_batches(spark, tmp_path):
    sink = BatchTable(
        spark, tmp_path, "id long, surplus long", net_surplus, max_parts=4
    )
    for batch_id in (0, 1, 1, 2, 3, 4, 4, 5, 6):
        rows = [(batch_id + 1, 1), (batch_id, -1)]
        sink.add(create_df(spark, "id long, surplus long", rows), batch_id)
        assert len(sink.table.version().parts) <= 4
    with pytest.raises(OpslakeError, match="checkpoint"):
        sink.add(create_df(spark, "id long, surplus long", [(3, 1)]), 2)
    assert_rows(sink.read(), [(0, -1), (7, 1)])


def test_capture_files_remain_after_stop_and_drop(spark, tmp_path):
    append_export_file(
        tmp_path,
        EVENTS,
        [make_event(1, 0, duration=1000), make_event(2, 0, duration=1001)],
    )
    rule = EventRule("rpc_completed", col("duration") > 1000)
    selected = select_events(
        stream_export(spark, tmp_path, EVENTS), {"duration": "long"}, [rule]
    )
    capture = Capture(spark, tmp_path, "slow")
    query = capture.start(selected)
    try:
        query.processAllAvailable()
        append_export_file(
            tmp_path,
            EVENTS,
            [make_event(2, 0, duration=1001), make_event(3, -(10**7), duration=5000)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    with pytest.raises(AlreadyExistsError):
        capture.create(selected.schema)
    capture.drop()
    captured_df = capture.read().select("event_id")
    capture.create(selected.schema)
    assert capture.read().isEmpty()
    assert_rows(captured_df, zip([2, 3]))


def test_watermarked_stream_deduplicates_and_drops_late_rows(spark, tmp_path):
    rates = ActivityRates(spark, tmp_path / "rates")
    for batch in (
        [(1, 0), (1, 0)],
        [(2, 7200), (1, 0)],
        [(2, 7200), (3, 7199), (4, 1)],
    ):
        append_export_file(
            tmp_path, EVENTS, [make_event(*event_args) for event_args in batch]
        )
        options = Pacing(until_idle=True, lateness="1 hour")
        rates.start(stream_export(spark, tmp_path, EVENTS), options).awaitTermination()
    counts = rates.read().select("window_start", "event_count")
    assert_rows(counts, [(at(0), 1), (at(7190), 1), (at(7200), 1)])


def test_sliding_windows(run):
    rows = [
        make_event(1, 10, "file_read_completed", size=2**20 * 40),
        make_event(2, 20, size=5),
    ]
    rates = run(
        jobs.stream_activity_rates, EVENTS, rows, width_seconds=20, slide_seconds=10
    )
    assert_rows(
        rates.drop("server_name", "waits_per_second"),
        [(at(0), 1, 0.0, 2.0), (at(10), 2, 0.05, 2.0), (at(20), 1, 0.05, 0.0)],
    )


def test_late_event_merges_two_bursts(run):
    def compute_bursts(*seconds):
        rows = [
            make_event(round(time * 1e6), time, attach_activity_id="a-b-1")
            for time in seconds
        ]
        result = run(jobs.stream_activity_groups, EVENTS, rows)
        return sorted(collect_rows(result, "activity_id", "started_at", "event_count"))

    last_burst = ("a-b", at(90.000001), 1)
    assert compute_bursts(0, 60, 90.000001) == [
        ("a-b", at(0), 1),
        ("a-b", at(60), 1),
        last_burst,
    ]
    assert compute_bursts(30) == [("a-b", at(0), 3), last_burst]


def test_ring_buffer_excludes_events_older_than_evicted_event(spark, tmp_path):
    def append_events(*events):
        append_export_file(
            tmp_path,
            EVENTS,
            [make_event(time, time, document="x" * size) for time, size in events],
        )

    append_events((9, 6), (8, 6), (10, 11))
    buffers = RingBuffers(spark, tmp_path / "buffers", budget_bytes=10)
    query = buffers.start(
        stream_export(spark, tmp_path, EVENTS), Pacing("100 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert collect_rows(buffers.read(), "event_id") == [(9,)]
        append_events((1, 1), (9, 6), (11, 3))
        query.processAllAvailable()
        assert_rows(
            buffers.read().select("position", "event_id", "buffered_bytes"),
            [(1, 11, 3), (2, 9, 9)],
        )
    finally:
        query.stop()


def test_context_fields_are_configurable_per_event_name(run, tmp_path):
    sample = dict(
        server_name="s",
        captured_at=at(),
        session_id=51,
        login_name="ann",
        host_name="h",
    )
    append_export_file(
        tmp_path,
        SESSIONS,
        [sample, {**sample, "captured_at": at(2), "login_name": "later"}],
    )
    rows = [make_event(1, 0), make_event(2, 1, "wait_info"), make_event(3, -1)]
    result = run(
        jobs.stream_session_context,
        EVENTS,
        rows,
        fields_by_event={"wait_info": ["host_name"]},
    )
    assert_rows(
        result.select("event_id", "login_name", "host_name"),
        [(1, "ann", "h"), (2, None, "h"), (3, None, None)],
    )


def test_late_alert_recomputes_throttling_for_subsequent_alerts(run, tmp_path):
    def run_throttle(*seconds):
        result = run(
            jobs.stream_alert_throttle,
            ERROR_LOG,
            [error(time, time) for time in seconds],
        )
        return sorted(collect_rows(result, "line_id", "suppressed_before"))

    alert = dict(
        name="severe", message_id=0, severity=17, enabled=1, delay_between_responses=60
    )
    append_export_file(tmp_path, SERVERS, [dict(server_name="s", alerts=[alert])])
    assert run_throttle(100, 130, 160, 200) == [(100, 0), (160, 1)]
    assert run_throttle(210, 220) == [(100, 0), (160, 1), (220, 2)]
    assert run_throttle() == run_throttle(130) == [(100, 0), (160, 1), (220, 2)]
    assert run_throttle(70) == [(70, 0), (130, 1), (200, 1)]


def test_changes_apply_on_commit_and_stale_updates_do_not_restore_deleted_rows(
    spark, tmp_path
):
    append_export_file(tmp_path, PEOPLE_LOG, [record(5, 2, "D", 1), record(2, 1, "C")])
    log = stream_export(spark, tmp_path, PEOPLE_LOG, files_per_batch=1)
    with pytest.raises(SchemaError):
        Article(log.schema, key=())
    article = Article(log.schema, PEOPLE_KEY)
    distributor = Distributor(spark, tmp_path / "hub", article)
    replica = Replica(spark, tmp_path / "east", article)
    replica.initialize(
        create_people_df(spark, (1, "b"), (1, "a"), (None, "c")), keyed=True
    )
    distributor.start(log, [replica], UNTIL_IDLE).awaitTermination()
    assert_rows(replica.set_aside.read().select("fname"), zip("bc"))
    assert_rows(replica.read(), create_people_df(spark, (1, "a")))
    assert collect_rows(distributor.uncommitted(), "lsn") == [(5,)]

    append_export_file(tmp_path, PEOPLE_LOG, [record(6, 2, "C")])
    append_export_file(
        tmp_path, PEOPLE_LOG, [record(0, 1, "U", 1, "old"), record(1, 1, "I", 2, "new")]
    )
    distributor.start(log, [replica], UNTIL_IDLE).awaitTermination()
    assert_rows(replica.read(), create_people_df(spark, (2, "new")))
    assert distributor.uncommitted().isEmpty()


def test_rollback_clears_pending_changes_but_later_commit_releases_them(
    spark, tmp_path, configure
):
    configure({MAX_PARTS_SETTING: "1"})
    batches = [
        [record(1, 1, "I", 1), record(2, 2, "I", 2), record(3, 3, "R")],
        [record(4, 1, "R"), record(5, 3, "I", 3)],
        [record(6, 1, "C")],
    ]
    distributor = Distributor(
        spark, tmp_path, Article(create_export_df(spark, PEOPLE_LOG).schema, PEOPLE_KEY)
    )
    for batch_id, (pending, released) in enumerate(
        [([1, 2], []), ([2], []), ([2], [1])]
    ):
        distributor.receive(
            create_export_df(spark, PEOPLE_LOG, *batches[batch_id]), batch_id
        )
        assert_rows(distributor.held.read().select("lsn"), zip(pending))
        assert_rows(distributor.released.read().select("lsn"), zip(released))


def test_stopped_site_catches_up_with_peers(spark, run, tmp_path):
    def publish(txn_id, sites):
        change = record(
            2 * txn_id, txn_id, "U", txn_id % 2, f"v{txn_id}", at(-txn_id), "east"
        )
        rows = [change, record(2 * txn_id + 1, txn_id, "C")]
        return run(jobs.peer_to_peer_replication, PEOPLE_LOG, rows, sites=sites)

    append_export_file(tmp_path, PEOPLE, [{"people_id": 1}])
    publish(1, ["east", "west"])
    publish(2, ["east"])
    east = publish(3, ["east"])
    assert_rows(east.select("people_id", "fname"), [(1, "v1"), (0, "v2")])
    west = jobs.peer_to_peer_replication(
        spark, str(tmp_path), ["west"], str(tmp_path / "work")
    )
    assert_rows(west, east)


def test_continuous_shipping_runs_both_jobs_until_one_stops(spark, tmp_path):
    append_export_file(tmp_path, PEOPLE_LOG, [record(1, 1, "I", 2), record(2, 1, "C")])
    log = stream_export(spark, tmp_path, PEOPLE_LOG)
    shipping = LogShipping(
        spark, tmp_path / "shipping", Article(log.schema, PEOPLE_KEY)
    )
    shipping.standby.initialize(create_people_df(spark))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(shipping.run, log, Pacing())
        deadline = monotonic() + 120
        while not shipping.status()["last_restored_file"] and monotonic() < deadline:
            sleep(0.2)
        spark.streams.active[0].stop()
        future.result(timeout=60)
    assert spark.streams.active == []
    assert_rows(shipping.standby.read(), create_people_df(spark, (2,)))


def test_standby_lags_until_copied_file_is_restored(spark, tmp_path):
    first = append_export_file(
        tmp_path, PEOPLE_LOG, [record(1, 1, "I", 2), record(2, 1, "C")]
    )
    log = stream_export(spark, tmp_path, PEOPLE_LOG)
    shipping = LogShipping(
        spark, tmp_path / "shipping", Article(log.schema, PEOPLE_KEY)
    )
    shipping.standby.initialize(create_people_df(spark, (1,)))
    shipping.start_copy(log, UNTIL_IDLE).awaitTermination()
    shipping.start_restore(UNTIL_IDLE).awaitTermination()
    second = append_export_file(
        tmp_path, PEOPLE_LOG, [record(3, 2, "I", 3), record(4, 2, "C")]
    )
    shipping.start_copy(log, UNTIL_IDLE).awaitTermination()
    assert shipping.status() == {
        "last_copied_file": second,
        "last_restored_file": first,
    }
    assert shipping.standby.read().count() == 2
    shipping.start_restore(UNTIL_IDLE).awaitTermination()
    assert (
        shipping.status()["last_restored_file"],
        shipping.standby.read().count(),
    ) == (second, 3)
