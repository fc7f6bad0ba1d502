"""Tests for bulk loads, bulk updates and deletes, identity inserts and the telemetry store."""

from datetime import date, datetime

import pyarrow as pa
import pytest
from opslake.errors import AlreadyExistsError, SchemaError
from opslake.plans import edits, jobs
from opslake.plans.ingest import TelemetryStore
from opslake.sources.exports import read_export
from opslake.sources.schemas import BACKUP_SETS, PEOPLE, TRACE
from opslake.sources.tables import Table
from tests.comparison import assert_rows, collect_rows
from tests.datasets import at, append_export_file, create_df


@pytest.mark.parametrize(
    "job",
    [
        jobs.telemetry_ingest,
        jobs.bulk_copy_round_trip,
        jobs.bulk_update_delete,
        jobs.identity_append,
        jobs.differential_backup,
        jobs.log_backup,
        jobs.point_in_time_restore,
        jobs.snapshot_revert,
        jobs.snapshot_replication,
        jobs.merge_replication,
    ],
)
def test_rerun_in_same_work_dir_returns_same_result(spark, small_data, tmp_path, job):
    first_run = collect_rows(job(spark, small_data, work_dir=str(tmp_path)))
    assert_rows(job(spark, small_data, work_dir=str(tmp_path)), first_run)


@pytest.fixture
def raw_lines(tmp_path):
    # Synthetic lines, most of them deliberately invalid.
    empty_fields = "\t" * 7
    lines = [
        "id\tname",
        f"1\t a{' ' * 30}{empty_fields}",
        f"\ta{empty_fields}",
        f"2\t{'x' * 21}{empty_fields}",
        f"two\ta{empty_fields}",
    ]
    (tmp_path / "lines.txt").write_text("\n".join(lines) + "\n")
    return str(tmp_path / "lines.txt")


def test_bulk_edits_record_affected_rows_with_inclusive_bounds(spark, tmp_path):
    ids = (29_740_283, 29_740_284, 34_546_956, 34_546_957, 39_549_000, 39_549_001, None)
    append_export_file(
        tmp_path,
        PEOPLE,
        [{"people_id": people_id, "lname": "OSKAREL"} for people_id in ids],
    )
    jobs.bulk_update_delete(spark, str(tmp_path), work_dir=str(tmp_path))
    assert Table(spark, tmp_path / "people_edited").notes()["affected"] == dict(
        rename_a=0, rename_b=7, rename_c=0, rename_d=1, delete_range=2
    )


def test_identity_starts_at_seed_and_increments_for_new_rows_only(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.declare("id int, source long, note string")
    for source_keys in ([30, 10], [10, 20, 30, 40]):
        batch_df = create_df(spark, "source long", zip(source_keys))
        edits.append_with_identity(
            table, batch_df, "id", "source", {"note": "new"}, seed=100, step=5
        )
    assert_rows(
        table.read(),
        [(100, 10, "new"), (105, 30, "new"), (110, 20, "new"), (115, 40, "new")],
    )


def test_filler_table_is_dropped_only_on_request(spark, small_data, tmp_path):
    row_count = jobs.filler_table_load(
        spark, small_data, work_dir=str(tmp_path)
    ).count()
    with pytest.raises(AlreadyExistsError):
        jobs.filler_table_load(spark, small_data, work_dir=str(tmp_path))
    assert (
        jobs.filler_table_load(spark, small_data, True, str(tmp_path)).count()
        == row_count
    )


def test_history_cleanup_is_idempotent(spark, usual_data, tmp_path):
    first_run = (
        jobs.history_cleanup(spark, usual_data, work_dir=str(tmp_path))
        .groupBy()
        .sum()
        .first()
    )
    append_export_file(
        tmp_path,
        BACKUP_SETS,
        Table(spark, tmp_path / "backup_history").read().toArrow(),
    )
    second_run = jobs.history_cleanup(spark, str(tmp_path)).groupBy().sum().first()
    assert (
        all(first_run[::2])
        and second_run[::2] == (0, 0, 0)
        and second_run[1::2] == first_run[1::2]
    )


def make_trace_row(row_id, server, start_time):
    return dict(
        row_id=row_id,
        server_name=server,
        trace_file="f",
        event_class=10,
        start_time=start_time,
    )


def test_store_deduplicates_late_rows_and_filters_by_server_and_day(spark, tmp_path):
    store = TelemetryStore(spark, str(tmp_path / "store"))
    initial_rows = [
        make_trace_row(1, "A\\x", at()),
        make_trace_row(2, "a\\x", at()),
        make_trace_row(3, "A\\x", None),
    ]
    append_export_file(
        tmp_path / "first",
        TRACE,
        [*initial_rows, make_trace_row(4, "A\\x", datetime.min)],
    )
    store.load(str(tmp_path / "first"), TRACE)
    append_export_file(
        tmp_path / "second",
        TRACE,
        [initial_rows[0], initial_rows[2], *[make_trace_row(5, "A\\x", at(60))] * 2],
    )
    assert_rows(
        store.load(str(tmp_path / "second"), TRACE),
        [
            ("trace_rows", "A\\x", date(2025, 3, 9), 3, 2, at(), at(60)),
            ("trace_rows", "A\\x", None, 1, 1, None, None),
        ],
    )
    assert_rows(store.read(TRACE).select("row_id"), zip(range(1, 6)))
    assert_rows(
        store.read(TRACE, ["A\\x"], [date(2025, 3, 9), None]).select("row_id"),
        zip([1, 3, 5]),
    )


def test_store_preserves_all_columns(spark, small_data, tmp_path):
    store = TelemetryStore(spark, str(tmp_path))
    store.load(small_data, TRACE)
    assert_rows(
        store.read(TRACE).drop("day"), read_export(spark, small_data, TRACE).distinct()
    )


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([make_trace_row(1, None, at())], "required value"),
        (pa.table({"row_id": ["1"]}), "row_id bigint"),
    ],
)
def test_store_rejects_invalid_export_without_partial_load(
    spark, tmp_path, rows, complaint
):
    append_export_file(tmp_path, TRACE, rows)
    store = TelemetryStore(spark, str(tmp_path / "store"))
    with pytest.raises(SchemaError, match=complaint):
        store.load(str(tmp_path), TRACE)
    assert not store.table(TRACE).exists()
