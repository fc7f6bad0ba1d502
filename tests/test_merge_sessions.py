"""Merge sessions exchange only new changes and never reprocess changes already merged."""

import pytest
from pyspark.sql.functions import col, lit, posexplode, xxhash64
from pyspark.sql.types import StructType

from opslake.defaults import PEOPLE_KEY
from opslake.errors import VerificationError
from opslake.functions.times import timestamp_literal
from opslake.plans.merge_sessions import (
    INITIAL_PROGRESS,
    MergeSessions,
    Progress,
    get_unmerged_changes,
)
from opslake.sources.exports import read_export
from opslake.sources.schemas import PEOPLE, PEOPLE_LOG
from opslake.sources.workspace import stage
from opslake.streaming.replicas import Replica
from tests.comparison import assert_rows, collect_rows
from tests.datasets import at, append_export_file, create_people_df, record
from tests.work_done import work_done

DECISION_COLUMNS = ("people_id", "action", "winning_site", "site_count", "conflict")


def make_transaction(lsn, site, op, people_id, fname, changed_at, committed=None):
    return [
        record(lsn, lsn, op, people_id, fname, at(changed_at), site),
        record(lsn + 1, lsn, "C", ts=at(committed or changed_at), site=site),
    ]


@pytest.fixture
def sessions_after(spark, tmp_path):
    """Return a function that appends transactions to the log and reopens the stored sessions."""

    def append_and_reopen(*transactions):
        append_export_file(tmp_path, PEOPLE_LOG, sum(transactions, []))
        log = read_export(spark, tmp_path, PEOPLE_LOG)
        snapshot = create_people_df(spark, (1, "a"), (2, "b"))
        return MergeSessions(
            snapshot, log, PEOPLE_KEY, ["east", "west"], f"{tmp_path}/merged"
        )

    return append_and_reopen


def assert_sites_hold(sessions, expected_rows, sites=("east", "west")):
    for site in sites:
        assert_rows(
            sessions.sites[site].read().select("people_id", "fname"), expected_rows
        )


def test_change_in_later_session_overrides_without_conflict(spark, sessions_after):
    sessions = sessions_after(
        make_transaction(10, "east", "U", 1, "east", 1),
        make_transaction(20, "west", "U", 1, "west", 5),
        make_transaction(30, "west", "D", 2, None, 5),
        make_transaction(40, "east", "U", 1, "slow", 2, committed=100),
    )
    sessions.run(1, at(100))
    expected_first = [(1, "update", "west", 2, True), (2, "delete", "west", 1, False)]
    assert_rows(sessions.decisions(1).select(*DECISION_COLUMNS), expected_first)
    assert_sites_hold(sessions, [(1, "west")])

    # Clock skew: this site's commit timestamp falls in a time range that was already merged.
    sessions = sessions_after(make_transaction(50, "west", "U", 2, "lagging", 3))
    sessions.run(2)
    expected_second = [(1, "update", "east", 1, False), (2, "insert", "west", 1, False)]
    assert_rows(sessions.decisions(2).select(*DECISION_COLUMNS), expected_second)
    assert_sites_hold(sessions, [(1, "slow"), (2, "lagging")])
    assert collect_rows(sessions.conflicts(), "session_number", "lsn") == [(1, 10)]
    with work_done(spark) as metrics:
        sessions.run(1, at(100))
        sessions.run(2)
    assert metrics["jobs"] == 0
    for session_number in (3, 4):
        with pytest.raises(ValueError):
            sessions.run(session_number, at(100))


def test_failed_session_resumes_and_offline_site_catches_up(
    sessions_after, monkeypatch
):
    sessions = sessions_after(
        make_transaction(10, "east", "U", 1, "east", 1),
        make_transaction(20, "west", "I", 3, "west", 1),
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Replica, "apply", None)
        sessions.run(1, at(10), absent=["west"])
    assert sessions.last_session() == 0
    sessions.run(1, at(10), absent=["west"])
    assert_sites_hold(sessions, [(1, "east"), (2, "b")], ["east"])
    assert_sites_hold(sessions, [(1, "a"), (2, "b")], ["west"])
    assert sessions.version_vector()["west"] < sessions.version_vector()["east"]

    sessions.run(2, at(20))
    assert_rows(
        sessions.decisions(2).select(*DECISION_COLUMNS),
        [(3, "insert", "west", 1, False)],
    )
    assert_sites_hold(sessions, [(1, "east"), (2, "b"), (3, "west")])
    assert set(sessions.version_vector().values()) == {
        Progress(at(20).isoformat(), 21, 21)
    }


def test_merged_history_is_not_rescanned(spark, tmp_path):
    for day, count in enumerate([1000, 1000, 1000, 10]):
        transactions = (
            make_transaction(day * 10_000 + 2 * n, "east", "U", n, "x", day)
            for n in range(count)
        )
        append_export_file(tmp_path, PEOPLE_LOG, sum(transactions, []))
    log = read_export(spark, tmp_path, PEOPLE_LOG)
    progress = INITIAL_PROGRESS.advanced(log, at(3))
    with work_done(spark) as metrics:
        unmerged_rows = get_unmerged_changes(
            log, {}, progress, progress.advanced(log, at(9))
        ).collect()
    assert len(unmerged_rows) == 10 and metrics["read"] <= 100


def test_large_session_does_not_collect_keys_to_driver(spark, tmp_path):
    ids_df = spark.range(60_000, numPartitions=1).select(
        "id", xxhash64("id").alias("people_id")
    )
    records_df = ids_df.select(
        "*", posexplode(lit(["U", "C"])).alias("step", "op")
    ).withColumns(
        {
            "lsn": 2 * col("id") + col("step"),
            "txn_id": col("id"),
            "ts": timestamp_literal(at()),
            "site": lit("east"),
            "fname": lit("new"),
        }
    )
    snapshot = stage(ids_df.to(StructType.fromDDL(PEOPLE.schema)))
    log = stage(records_df.to(StructType.fromDDL(PEOPLE_LOG.schema)))
    sessions = MergeSessions(snapshot, log, PEOPLE_KEY, ["east"], str(tmp_path))
    with work_done(spark) as metrics:
        sessions.run(1)
        sessions.verify()
    assert metrics["largest_result"] < 100_000
    assert sessions.decisions(1).filter("action = 'update'").count() == 60_000
    assert sessions.sites["east"].read().filter("fname = 'new'").count() == 60_000


def test_verification_detects_site_drift_in_unmodified_row(spark, sessions_after):
    sessions = sessions_after(make_transaction(10, "east", "U", 1, "new", 1))
    sessions.sites["west"].initialize(create_people_df(spark, (1, "a"), (2, "drifted")))
    sessions.run(1)
    with pytest.raises(VerificationError):
        sessions.verify()
