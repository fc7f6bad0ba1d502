"""Tests for checksum-based differential backups, checked against a full per-key diff."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from opslake.errors import (
    BrokenBackupChainError,
    NotFoundError,
    SchemaError,
    VerificationError,
)
from opslake.operators.checksum_tree import ChecksumTree, apply_differences
from opslake.plans import table_jobs
from opslake.plans.backups import BackupStore
from opslake.plans.logless import LoglessBackups, create_differential_backup
from opslake.sources.tables import Table
from opslake.sources.workspace import stage
from tests.comparison import assert_rows
from tests.datasets import create_people_df, create_df
from tests.work_done import work_done


def reference_diff(old_rows, new_rows, num_key_cols):
    counts_by_key = defaultdict(lambda: (Counter(), Counter()))
    for side, rows in enumerate((old_rows, new_rows)):
        for row in rows:
            counts_by_key[row[:num_key_cols]][side][row] += 1
    for key, (before, after) in counts_by_key.items():
        if not after:
            yield "D", *key, *[None] * (len(old_rows[0]) - num_key_cols), 0
        elif before != after:
            yield from (
                ("U" if before else "I", *row, count) for row, count in after.items()
            )


@pytest.mark.parametrize("key", [["id"], ["id", "a"]])
def test_differential_backup_matches_reference_diff(spark, tmp_path, key):
    rng = Random(len(key))
    strings = [None, "", "x", "X", "x "]
    ids = [None, -(2**63), 2**63 - 1, *range(-50, 400)]
    old_rows = [(rng.choice(ids), *rng.choices(strings, k=2)) for _ in range(700)]
    old_rows += [(7, "", "")] * 9
    new_rows = [
        (id_, b, a) if rng.random() < 0.05 else (id_, a, b)
        for id_, a, b in old_rows[30:-1]
    ]
    new_rows += [(1000, None, None), (1000, None, None), (None, "new", None)]
    snapshots = (
        create_df(spark, "id long, a string, b string", rows)
        for rows in (old_rows, new_rows)
    )
    diff_df = create_differential_backup(*snapshots, key, str(tmp_path))
    assert_rows(diff_df, reference_diff(old_rows, new_rows, len(key)))


def test_diff_shuffles_only_rows_in_changed_leaves(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    old_df = stage(spark.range(0, 3_000_000, 10).withColumn("value", F.hash("id")))
    is_changed = col("id").between(1000, 3000) | (col("id") == 2_000_000)
    new_df = stage(old_df.withColumn("value", when(~is_changed, col("value"))))
    tree = ChecksumTree.fitted(old_df, ["id"])
    checksums_df = stage(tree.checksums(old_df))
    with work_done(spark) as metrics:
        assert len(tree.differences(old_df, checksums_df, new_df).collect()) == 202
    assert metrics["shuffled"] < (old_df.count() + new_df.count()) / 100
    assert tree.differing_leaves(old_df.repartition(3), checksums_df).isEmpty()


def test_heavily_duplicated_row_is_restored_across_partitions(spark, many_partitions):
    diff_df = create_df(spark, "op string, id long, copies long", [("I", 1, 500_001)])
    restored_df = apply_differences(spark.range(0), diff_df, ["id"])
    counts = [
        count
        for _, count in restored_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(counts) == 500_001 and len(counts) > 2


def test_restores_any_backup_set(spark, tmp_path):
    snapshots = [
        [(1, "a"), (2, "b"), (None, "c")],
        [(1, "z"), (None, "c")],
        [(3, "y"), (3, "y")],
    ]
    table = Table(spark, tmp_path / "live")
    paths = (f"{tmp_path}/live", f"{tmp_path}/backups")
    for rows, expected in zip(
        snapshots, [(1, "FULL", 3), (2, "DIFF", 2), (3, "DIFF", 4)]
    ):
        table.replace(create_people_df(spark, *rows))
        assert_rows(table_jobs.back_up_table(spark, *paths, ["people_id"]), [expected])
    full_backup, *differentials = BackupStore(spark, paths[1]).sets()
    assert {backup.base for backup in differentials} == {full_backup.set_id}
    for position, rows in enumerate(snapshots, 1):
        table_jobs.restore_table(spark, *paths, position)
        assert_rows(table.read(), create_people_df(spark, *rows))


def test_invalid_differential_backup_is_not_recorded(spark, tmp_path, monkeypatch):
    backups = LoglessBackups(BackupStore(spark, tmp_path))
    people_df = create_people_df(spark, (1, "a"))
    with pytest.raises(NotFoundError):
        backups.differential_backup(people_df)
    backups.store.full_backup({"rows": people_df})
    with pytest.raises(BrokenBackupChainError):
        backups.differential_backup(people_df)
    backups.full_backup(people_df, ["people_id"])
    with pytest.raises(SchemaError):
        backups.differential_backup(people_df.drop("phone"))
    monkeypatch.setattr(ChecksumTree, "rows_in", lambda _, df, leaves: df.limit(0))
    with pytest.raises(VerificationError):
        backups.differential_backup(create_people_df(spark, (1, "b")))
    assert len(backups.store.sets()) == 2
