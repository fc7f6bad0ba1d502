"""Tests that file-level edits match a full rewrite and leave unaffected files untouched."""

import pytest
from pyspark.sql.functions import col, lit

from opslake.errors import SchemaError
from opslake.operators.row_changes import Delete, Update, apply_statements
from opslake.plans import jobs
from opslake.plans.file_edits import RangePartitionedTable, edit_table
from opslake.sources.tables import Table
from opslake.sources.workspace import stage
from tests.comparison import assert_rows, collect_rows
from tests.datasets import create_df
from tests.work_done import work_done


def get_input_files(table):
    return set(table.read().inputFiles())


@pytest.fixture
def ranged(spark, tmp_path):
    ids = [None, None, -(2**63), -11, -10, -1, 0, 5, 5, 9, 10, 25, 31, 2**63 - 1]
    table = RangePartitionedTable(spark, tmp_path)
    table.create(
        stage(create_df(spark, "id long, name string", [(n, "a") for n in ids])),
        "id",
        10,
    )
    return table


def test_narrow_range_edit_skips_unaffected_files(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.create(spark.range(0, 8000, 1, 8).withColumn("name", lit("a")))
    name_update = Update({"name": "b"}, col("id").between(1995, 2004))
    for statement in (name_update, Delete(col("id") == 7000)):
        files_before = get_input_files(table)
        expected_df = apply_statements(table.read(), {"edit": statement})
        with work_done(spark) as metrics:
            metadata = edit_table(table, statement).notes
        assert_rows(table.read(), expected_df)
        assert (
            len(files_before - get_input_files(table))
            == metadata["files_rewritten"]
            <= 2
        )
        assert metrics["shuffled"] < 50
    assert (table.version().rows, metadata["rows_affected"]) == (7999, 1)
    with work_done(spark) as metrics:
        edit_table(table, Delete(col("id") == 4500))
    assert metrics["read"] <= 3000
    with pytest.raises(SchemaError):
        edit_table(table, Delete(), keys=(1, 2))


def test_edits_move_rows_between_partitions_and_track_partition_versions(ranged):
    ranged.run(Update({"id": col("id") + 20}), keys=(5, 5), name="move")
    ranged.run(Update({"name": "a"}, col("id").isNull()))
    ranged.run(Delete(), keys=(None, -10))
    ranged.run(Delete(col("name") == "absent"))
    assert_rows(
        ranged.read().drop("name"),
        [(None, None, 2)] * 2
        + [(-1, -1, 3), (0, 0, 1), (9, 0, 1), (10, 1, 0), (31, 3, 0)]
        + [(25, 2, 1)] * 3
        + [(2**63 - 1, (2**63 - 1) // 10, 0)],
    )
    history = collect_rows(
        ranged.history(), "version", "statement", "rows_affected", "files_rewritten"
    )
    assert history == [
        (1, "move", 2, 1),
        (2, None, 2, 1),
        (3, None, 3, 3),
        (4, None, 0, 0),
    ]
    assert collect_rows(ranged.history(), "parts_searched")[::2] == [(1,), (3,)]
    initial_df = ranged.read(0).filter("id < -10").select("id_range", "written_in")
    assert_rows(initial_df, [(-(2**63) // 10, 0), (-2, 0)])


def test_failed_statement_leaves_table_unchanged(ranged):
    files_before = get_input_files(ranged.table)
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        ranged.run(Update({"id": col("id") + 1}))
    assert get_input_files(ranged.table) == files_before and ranged.last_version() == 0
    edit_table(ranged.table, Delete())
    assert (ranged.read().count(), ranged.read(0).count()) == (0, 14)


def test_edit_rewrites_only_affected_file_in_large_partition(
    spark, tmp_path, many_partitions
):
    partitioned_table = RangePartitionedTable(spark, tmp_path)
    partitioned_table.create(stage(spark.range(4000)), "id")
    files_before = get_input_files(partitioned_table.table)
    partitioned_table.run(Delete(), keys=(7, 7))
    assert (
        len(files_before) > 4
        and len(files_before - get_input_files(partitioned_table.table)) == 1
    )


def test_targeted_edits_are_idempotent(spark, small_data, tmp_path):
    first_run = collect_rows(
        jobs.targeted_edits(spark, small_data, work_dir=str(tmp_path))
    )
    assert_rows(
        jobs.targeted_edits(spark, small_data, work_dir=str(tmp_path)), first_run
    )
    assert RangePartitionedTable(spark, tmp_path / "people_ranged").last_version() == 5
