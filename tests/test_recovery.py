"""Test backups, restores, snapshots, batch replication and the maintenance plan."""

import shutil
from datetime import time, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from opslake.defaults import PEOPLE_KEY
from opslake.errors import (
    BrokenBackupChainError,
    NotFoundError,
    ReadOnlyError,
    VerificationError,
)
from opslake.plans import jobs, replication, snapshots
from opslake.plans.backups import BackupStore
from opslake.plans.maintenance import MaintenancePlan
from opslake.plans.recovery import TableRecovery
from opslake.plans.schedule import BackupSchedule, Timetable
from opslake.sources.exports import read_exports
from opslake.sources.journal import Journal
from opslake.sources.schemas import BACKUP_SETS, PEOPLE, PEOPLE_LOG
from opslake.sources.tables import Table
from tests.comparison import assert_rows, connect, collect_rows
from tests.datasets import at, create_export_df, create_people_df, record


@pytest.fixture
def store(spark, tmp_path):
    return BackupStore(spark, tmp_path / "backups")


@pytest.fixture
def recovery(store):
    return TableRecovery(store, "people", PEOPLE_KEY)


def test_backup_sets_accumulate_and_latest_base_skips_copy_only(spark, store):
    with pytest.raises(NotFoundError):
        store.latest()
    first = store.full_backup({"t": spark.range(2)})
    second = store.full_backup({"t": spark.range(3)}, copy_only=True)
    assert (store.sets(), store.latest(), store.latest_base()) == (
        [first, second],
        second,
        first,
    )
    assert [store.read(backup, "t").count() for backup in store.sets()] == [2, 3]
    assert all(".zstd." in file for file in store.read(first, "t").inputFiles())


def test_partially_written_backup_set_is_not_listed(spark, store):
    with pytest.raises(PySparkException):
        store.full_backup(
            {"good": spark.range(2), "bad": spark.range(2).selectExpr("1 div id AS id")}
        )
    assert store.sets() == []


def test_verification_detects_modified_backup_files(spark, store):
    backup = store.full_backup({"t": spark.range(3, numPartitions=1)})
    store.verify(backup)
    (file,) = Path(store.location(backup.set_id, "t")).glob("*.parquet")
    shutil.copy(file, file.with_name("copy.parquet"))
    assert not store.verification_report(backup).first().verified
    with pytest.raises(VerificationError):
        store.verify(backup)


def test_verified_full_backup_metrics_match_source(spark, any_data):
    report_df = jobs.verified_full_backup(spark, any_data).drop("checksum")
    expected = []
    for table in ("people", "people_changes"):
        rows = connect(any_data).table(table).fetchall()
        values = [value for row in rows for value in row]
        text_bytes = sum(
            len(value.encode()) for value in values if isinstance(value, str)
        )
        expected.append((table, len(rows), values.count(None), text_bytes, True))
    assert_rows(report_df, expected)


@pytest.fixture
def log(spark):
    """Transaction 1 has the oldest changes but commits last; transaction 5 never commits."""
    return create_export_df(
        spark,
        PEOPLE_LOG,
        record(1, 1, "U", 1, "stale"),
        record(2, 1, "I", 9, "stale"),
        record(3, 1, "I", 8, "late"),
        record(4, 2, "U", 1, "one"),
        record(5, 2, "D", 9),
        record(6, 2, "U", 2, "two"),
        record(7, 2, "C", ts=at(hours=1)),
        record(8, 3, "D", 3),
        record(9, 3, "I", 4, "four"),
        record(10, 3, "C", ts=at(1, hours=2)),
        record(11, 1, "C", ts=at(hours=3)),
        record(12, 5, "D", 1),
        record(13, 5, "R", ts=at(hours=3)),
    )


BASE_ROWS = [(1, "one"), (2, "two"), (2, "two"), (3, "three"), (None, "none")]
FINAL_ROWS = [(1, "one"), (2, "two"), (4, "four"), (8, "late"), (None, "none")]


def test_differential_requires_full_backup_and_is_cumulative(spark, recovery, log):
    with pytest.raises(NotFoundError):
        recovery.differential_backup(log)
    full_backup = recovery.full_backup(create_people_df(spark, *BASE_ROWS))
    first_diff = recovery.differential_backup(log, at(hours=1))
    second_diff = recovery.differential_backup(log)
    assert first_diff.base == second_diff.base == full_backup.set_id
    assert collect_rows(recovery.differences(first_diff), "people_id", "op") == [
        (2, "U")
    ]
    assert_rows(
        recovery.differences(second_diff).select("people_id", "op"),
        zip([2, 3, 4, 8], "UDII"),
    )
    recovery.check_differential(second_diff, create_people_df(spark, *FINAL_ROWS))
    with pytest.raises(VerificationError):
        recovery.check_differential(first_diff, create_people_df(spark, *FINAL_ROWS))


@pytest.mark.parametrize("differential_at", [None, at(), at(hours=1), at(hours=3)])
def test_restore_result_is_independent_of_differential_timing(
    spark, tmp_path, recovery, log, differential_at
):
    recovery.full_backup(create_people_df(spark, *BASE_ROWS))
    recovery.log_backup(log, at(hours=2))
    if differential_at:
        recovery.differential_backup(log, differential_at)
    recovery.log_backup(log, at(hours=4))
    target = Table(spark, tmp_path / "restored")
    assert_rows(
        target.read(recovery.restore(at(hours=3), target)),
        create_people_df(spark, *FINAL_ROWS),
    )
    rows_at_hour_2 = [(1, "one"), (2, "two"), (3, "three"), (None, "none")]
    assert_rows(
        target.read(recovery.restore(at(hours=2), target)),
        create_people_df(spark, *rows_at_hour_2),
    )


def test_restore_uses_latest_full_backup_before_recovery_point(
    spark, tmp_path, recovery, log
):
    first_full = recovery.full_backup(create_people_df(spark, *BASE_ROWS))
    recovery.log_backup(log, at(hours=4))
    second_full = recovery.full_backup(
        create_people_df(spark, *FINAL_ROWS), at(hours=3), log
    )
    target = Table(spark, tmp_path / "restored")
    for stop_at, full_backup, rows in (
        (at(), first_full, BASE_ROWS),
        (at(hours=4), second_full, FINAL_ROWS),
    ):
        assert (
            recovery.restore(stop_at, target).notes["sets"][0] == full_backup.position
        )
        assert_rows(target.read(), create_people_df(spark, *rows))


def test_restore_reads_only_logs_between_full_backup_and_recovery_point(
    spark, tmp_path, recovery, log
):
    """Transaction 1 commits after the full backup but must not overwrite the backup's newer changes."""
    older_backup = recovery.log_backup(log, at(hours=1))
    rows_at_hour_1 = [(1, "one"), (2, "two"), (3, "three"), (None, "none")]
    with pytest.raises(ValueError):
        recovery.full_backup(create_people_df(spark, *rows_at_hour_1), at(hours=1))
    full_backup = recovery.full_backup(
        create_people_df(spark, *rows_at_hour_1), at(hours=1), log
    )
    required_backup, newer_backup = (
        recovery.log_backup(log, at(hours=hours)) for hours in (3, 5)
    )
    late_record_df = create_export_df(spark, PEOPLE_LOG, record(14, 3, "I", 7, "seven"))
    late_record_backup = recovery.log_backup(late_record_df, at(hours=6))
    for unused_backup in (older_backup, newer_backup):
        shutil.rmtree(recovery.store.location(unused_backup.set_id, "people"))
    target = Table(spark, tmp_path / "restored")
    restored_positions = recovery.restore(at(hours=3), target).notes["sets"]
    assert restored_positions == [
        full_backup.position,
        required_backup.position,
        late_record_backup.position,
    ]
    assert_rows(target.read(), create_people_df(spark, *FINAL_ROWS, (7, "seven")))


def test_reading_changes_without_log_backups_raises_not_found(recovery):
    with pytest.raises(NotFoundError):
        recovery.changes_backed_up_at(at())


def test_backup_history_entries_are_read_only_once(spark, store, monkeypatch):
    entries_read, original_get = [], Journal.get
    monkeypatch.setattr(
        Journal,
        "get",
        lambda *args: entries_read.append(args[1]) or original_get(*args),
    )
    for count in (1, 2):
        store.full_backup({"t": spark.range(1)})
        assert len(store.sets()) == len(store.sets("FULL")) == count
    assert entries_read == [1, 2]


def test_schedule_resumes_without_duplicate_backups(spark, tmp_path, log):
    timetable = Timetable(time(1), log_every=timedelta(hours=12))
    plan = BackupSchedule(
        "people",
        create_people_df(spark, *BASE_ROWS),
        log,
        PEOPLE_KEY,
        (),
        str(tmp_path),
    )
    plan.run(at(), at(hours=12), timetable)
    summary_df = plan.run(at(), at(hours=37), timetable)
    backup_kinds = [backup.kind for backup in plan.recovery.store.sets()]
    assert backup_kinds == ["FULL", "LOG", "LOG", "DIFF", "LOG"]
    assert plan.restored.notes()["sets"] == [1, 4, 5]
    assert ("null_key", 1) in collect_rows(plan.findings.read())
    assert_rows(
        summary_df,
        [
            ("FULL", at(hours=1), 4, len("onetwothreenone")),
            ("LOG", at(hours=12), 5, len("stalestalelatefour")),
            ("LOG", at(hours=24), 0, 0),
            ("DIFF", at(hours=25), 3, len("latefour")),
            ("LOG", at(hours=36), 0, 0),
            ("RESTORE", at(hours=36), 5, len("onetwofourlatenone")),
        ],
    )


def test_manifest_lists_every_log_backup_and_identifies_corrupt_backup(
    spark, tmp_path, log
):
    plan = BackupSchedule(
        "people",
        create_people_df(spark, *BASE_ROWS),
        log,
        PEOPLE_KEY,
        (),
        str(tmp_path),
    )
    plan.run(at(), at(hours=5), Timetable(time(0)))
    record_counts = dict(
        collect_rows(plan.log_manifest.table.read(), "backup_time", "record_count")
    )
    assert sorted(record_counts) == [at(minutes=30 * n) for n in range(1, 11)]
    assert min(record_counts.values()) == 0

    # Deliberately corrupt one backup by duplicating its records.
    (log_set,), largest_backup_time = plan.recovery.store.sets("LOG"), max(
        record_counts, key=record_counts.get
    )
    duplicates_df = plan.recovery.read(log_set).filter(
        f"backup_time = timestamp_ntz'{largest_backup_time}'"
    )
    duplicates_df.write.parquet(
        plan.recovery.store.location(log_set.set_id, "people"), "append"
    )
    with pytest.raises(VerificationError, match=f"log backup of {largest_backup_time}"):
        plan.run(at(), at(hours=5), Timetable(time(0)))


def test_restore_rejects_broken_chain_without_creating_target(
    spark, tmp_path, recovery, log
):
    unrelated_full = recovery.full_backup(create_people_df(spark))
    full_backup = recovery.full_backup(create_people_df(spark, *BASE_ROWS))
    differential = recovery.differential_backup(log, at(hours=1))
    first_log, second_log = (
        recovery.log_backup(log, at(hours=hours)) for hours in (2, 4)
    )
    target = Table(spark, tmp_path / "restored")
    for chain in (
        [first_log, second_log],
        [full_backup, second_log],
        [full_backup, first_log],
        [unrelated_full, differential, first_log, second_log],
    ):
        with pytest.raises(BrokenBackupChainError):
            recovery.restore(at(hours=3), target, chain)
    with pytest.raises(BrokenBackupChainError, match="taken after"):
        recovery.restore(at(), target, [full_backup, differential])
    shutil.rmtree(recovery.store.location(second_log.set_id, "people"))
    with pytest.raises(BrokenBackupChainError, match="missing"):
        recovery.restore(at(hours=3), target)
    assert not target.exists()


def test_log_backups_resume_from_retained_log_without_duplicates(spark, recovery, log):
    first_backup = recovery.log_backup(log.union(log), at(hours=2, minutes=29))
    retained_df = recovery.retained_log(log)
    assert first_backup.until == at(hours=2)
    assert_rows(retained_df.select("txn_id").distinct(), zip([1, 3, 5]))
    late_record_df = create_export_df(spark, PEOPLE_LOG, record(14, 2, "I", 7))
    second_backup = recovery.log_backup(
        retained_df.unionByName(late_record_df), at(hours=3)
    )
    assert second_backup.since == first_backup.until
    assert_rows(
        recovery.changes_backed_up_at(at(hours=1)).select("lsn"), zip([4, 5, 6, 14])
    )
    backup_time_by_txn = {1: at(hours=3), 2: at(hours=1), 3: at(hours=2, minutes=30)}
    records = collect_rows(log.union(late_record_df), "lsn", "txn_id")
    assert_rows(
        recovery.backed_up_log().select("lsn", "backup_time"),
        [
            (lsn, backup_time_by_txn[txn])
            for lsn, txn in records
            if txn in backup_time_by_txn
        ],
    )


def test_snapshot_is_read_only_and_revert_restores_its_rows(spark, tmp_path):
    live_table = Table(spark, tmp_path / "live")
    snapshot = Table(spark, tmp_path / "snapshot")
    live_table.create(create_people_df(spark, *BASE_ROWS))
    snapshots.take_snapshot(live_table.read(), snapshot)
    live_table.replace(create_people_df(spark, *FINAL_ROWS))
    with pytest.raises(ReadOnlyError):
        snapshot.append(create_people_df(spark, (4,)))
    report_df = snapshots.revert_to_snapshot(live_table, snapshot).select(
        "people_id", "effect", "copies"
    )
    assert_rows(
        report_df,
        [(2, "regained", 1), (3, "regained", 1), (4, "lost", 1), (8, "lost", 1)],
    )
    assert_rows(live_table.read(), create_people_df(spark, *BASE_ROWS))


def test_subscriber_catches_up_after_missed_snapshot(spark, tmp_path):
    publication = replication.Publication(spark, tmp_path / "publication")
    east, west = (
        replication.Subscriber(spark, name, tmp_path / name)
        for name in ("east", "west")
    )
    publication.publish({"t": spark.range(5)})
    publication.synchronize(east)
    publication.publish({"t": spark.range(2)})
    for _ in range(2):
        publication.synchronize(east, west)
    assert [site.article("t").read().count() for site in (east, west)] == [2, 2]
    assert [entry["rows"] for entry in east.history.records()] == [{"t": 5}, {"t": 2}]
    assert west.history.last_number() == 1


def test_merge_converges_sites_and_records_conflicts(spark, tmp_path):
    log = create_export_df(
        spark,
        PEOPLE_LOG,
        record(1, 1, "U", 2, "west", at(5), "west"),
        record(2, 1, "U", 2, "east", at(5), "east"),
        record(3, 1, "D", 2, None, at(4), "north"),
        record(4, 1, "D", 3, "stray value", at(1), "east"),
        record(5, 1, "D", 3, None, at(2), "west"),
        record(6, 1, "U", 1, None, at(1), "east"),
        record(7, 1, "D", 1, None, at(0), "west"),
        record(8, 1, "C"),
    )
    *sites, conflicts = (
        Table(spark, tmp_path / name) for name in ("east", "west", "conflicts")
    )
    for _ in range(2):
        decisions_df = replication.merge_sites(
            create_people_df(spark, *BASE_ROWS), log, PEOPLE_KEY, sites, conflicts
        )
        assert_rows(
            decisions_df.select(decisions_df.columns[:6]),
            [
                (1, "update", "east", 6, 2, True),
                (2, "update", "east", 2, 3, True),
                (3, "delete", "west", 5, 2, False),
            ],
        )
        assert_rows(conflicts.read().select("lsn"), zip([1, 3, 7]))
        for site in sites:
            assert_rows(
                site.read(),
                create_people_df(spark, (1, None), (2, "east"), (None, "none")),
            )


def test_maintenance_plan_resumes_from_first_incomplete_task(
    spark, small_data, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("no space left")

    people_df, history_df = read_exports(spark, small_data, PEOPLE, BACKUP_SETS)
    plan = MaintenancePlan(
        "people", people_df, "people_id", history_df, at(days=-23), str(tmp_path)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BackupStore, "full_backup", raise_disk_full)
        plan.run("week 1")
    assert plan.statistics.exists() and not plan.history.exists()
    resumed_result = plan.run("week 1")
    assert plan.rebuilt.version().number == len(plan.backups.sets()) == 1
    assert_rows(plan.rebuilt.read(), people_df)
    assert_rows(plan.run("week 2"), resumed_result)
    assert len(plan.backups.sets()) == 2
