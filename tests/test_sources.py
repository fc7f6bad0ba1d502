"""Tests for versioned tables, the shared workspace, delimited text and JDBC."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from opslake.errors import (
    AlreadyExistsError,
    NotFoundError,
    OpslakeError,
    ReadOnlyError,
    SchemaError,
)
from opslake.sources import delimited, workspace
from opslake.sources.delimited import Separators
from opslake.sources.journal import Journal
from opslake.sources.tables import Table
from tests.comparison import assert_rows
from tests.datasets import at, create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    "\\u000009",
    "a\tb",
    "\r\n",
    '"',
    "\\",
    "\ufeff",
    "007 ",
    "🌿|~",
]


def test_journal_returns_last_record_and_rejects_overwrites(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for number in range(1, 10):
        assert journal.last_number() == number - 1
        journal.add({"number": number, "text": "é"})
    assert journal.last() == {"number": 9, "text": "é"}
    with pytest.raises(AlreadyExistsError):
        journal.add({}, number=9)


def test_recreating_table_requires_replace(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(NotFoundError):
        table.read()
    table.create(spark.range(3))
    for recreate in (
        lambda: table.create(spark.range(1)),
        lambda: table.declare("x int"),
    ):
        with pytest.raises(AlreadyExistsError):
            recreate()
    assert table.declare("x int", replace=True).schema.names == ["x"]


def test_reads_use_snapshot_isolation(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.create(create_df(spark, "id long, name string", [(1, "a")]))
    snapshot = table.read()
    table.append(create_df(spark, "name string, id int", [("b", 2)]))
    assert table.replace(table.read().withColumn("id", col("id") * 10)).rows == 2
    assert_rows(table.read(), [(10, "a"), (20, "b")])
    assert len(table.unused_folders(keep_versions=1)) == 2
    assert table.unused_folders(keep_versions=2) == []
    table.truncate()
    assert (table.read().count(), table.read().dtypes) == (0, snapshot.dtypes)
    assert_rows(snapshot, [(1, "a")])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.create(spark.range(2))
    failing_df = spark.range(100, numPartitions=4).select(
        expr("1 div (99 - id)").alias("id")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    with pytest.raises(SchemaError):
        table.append(spark.range(1).toDF("other"))
    assert_rows(table.read(), [(0,), (1,)])


def test_publish_rejects_stale_base_version(spark, tmp_path):
    table = Table(spark, tmp_path)
    base_version = table.create(spark.range(1))
    table.append(spark.range(1))
    with pytest.raises(AlreadyExistsError):
        table.publish(
            base_version.parts, base_version.schema, follows=base_version.number
        )
    assert table.read().count() == 2


def test_read_only_table_rejects_writes(spark, tmp_path):
    Table(spark, tmp_path).create(spark.range(1), read_only=True)
    table, df = Table(spark, tmp_path), spark.range(1)
    for write in (table.truncate, lambda: table.append(df), lambda: table.replace(df)):
        with pytest.raises(ReadOnlyError):
            write()


def test_staging_uses_shared_folder_and_cleans_up_temporary_data(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(shared_dir) in file for file in workspace.stage(spark.range(5)).inputFiles()
    )
    paths_before = set(shared_dir.iterdir())
    with workspace.temporary_stages(spark) as stage:
        assert stage(spark.range(5)).count() == 5
    assert set(shared_dir.iterdir()) == paths_before


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(OpslakeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_row_ranges_apply_per_file_across_splits(
    spark, tmp_path, configure, many_partitions
):
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{name}{number}\n" for number in range(1, 201))
        )
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    lines = delimited.read_lines(spark, str(tmp_path), first_row=2, last_row=150)
    assert_rows(
        lines, [(f"{name}{number}",) for name in "ab" for number in range(2, 151)]
    )


def test_read_delimited_rejects_wrong_field_count(spark, tmp_path):
    (tmp_path / "rows").write_text("1\t2\n")
    with pytest.raises(PySparkException, match="expected 1 fields"):
        delimited.read_delimited(spark, str(tmp_path), spark.range(1).schema).collect()


@pytest.mark.parametrize(
    ("field", "row"), [("", "\n"), ("\n", "\r\n"), ("x", "\n"), ("\\", "\n")]
)
def test_ambiguous_separators_are_rejected(field, row):
    with pytest.raises(ValueError):
        Separators(field, row)
