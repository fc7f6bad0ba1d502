"""Tests for verifying multiple backup sets and resolving their timestamps in a single scan."""

from datetime import datetime

import pytest

from opslake.errors import VerificationError
from opslake.plans.backups import BackupStore, backup_set_time
from tests.comparison import assert_rows
from tests.datasets import create_df

TABLE = "odd name%"


@pytest.fixture
def store(spark, tmp_path):
    backup_store = BackupStore(spark, tmp_path / "sets")
    for day, values in enumerate(([1, 2], [], [1, 2]), 1):
        df = create_df(spark, "value int", zip(values))
        backup_store.full_backup({TABLE: df}, as_of=datetime(2025, 3, day))
    return backup_store


def test_single_scan_assigns_each_row_its_backup_set_timestamp(store):
    day = backup_set_time(store.sets()).cast("string").substr(10, 1)
    actual_df = store.read_all(store.sets(), TABLE).select("value", day)
    assert_rows(actual_df, [(1, "1"), (2, "1"), (1, "3"), (2, "3")])


@pytest.mark.parametrize("position", [2, 3])
def test_verify_identifies_modified_backup_set(spark, store, position):
    store.full_backup({TABLE: create_df(spark, "value string", [("another schema",)])})
    store.verify(*store.sets(), store.latest())
    modified_path = store.location(store.sets()[position - 1].set_id, TABLE)
    create_df(spark, "value int", [(2,)]).write.mode("append").parquet(modified_path)
    with pytest.raises(VerificationError, match=f"set {position} has changed"):
        store.verify(*store.sets())


def test_rejects_path_traversal_in_table_name(spark, tmp_path):
    with pytest.raises(ValueError, match="single folder"):
        BackupStore(spark, tmp_path).full_backup({"../people": spark.range(1)})
