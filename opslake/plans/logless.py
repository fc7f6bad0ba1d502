"""Differential backups for a table with no change log, computed by diffing against its full backup."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from opslake.errors import BrokenBackupChainError, NotFoundError, SchemaError
from opslake.operators.checksum_tree import (
    ROWS_PER_LEAF,
    ChecksumTree,
    apply_differences,
)
from opslake.operators.compare import require_same_rows
from opslake.plans.backups import DIFFERENTIAL, FULL, BackupSet, BackupStore
from opslake.sources.tables import Table, Version
from opslake.sources.workspace import scratch_space, stage


class LoglessBackups:
    """Backs up and restores the table `name`. Input DataFrames are scanned more than once."""

    def __init__(self, store: BackupStore, name: str = "rows"):
        self.store = store
        self.name = name
        self._checksums = f"{name}_checksums"

    def read(self, backup: BackupSet) -> DataFrame:
        """Read the rows of a full backup, or the `diff_by_key` output stored in a differential."""
        return self.store.read(backup, self.name)

    def full_backup(
        self,
        source_df: DataFrame,
        key_cols: Sequence[str],
        rows_per_leaf: int = ROWS_PER_LEAF,
    ) -> BackupSet:
        """Back up a table along with the baseline checksums used by later differentials."""
        if not key_cols or {"op", "copies"} & set(source_df.columns):
            raise SchemaError("a table needs a key, and no column named op or copies")
        tree = ChecksumTree.fitted(source_df, key_cols, rows_per_leaf)
        tables = {self.name: source_df, self._checksums: tree.checksums(source_df)}
        return self.store.add(FULL, tables, notes={"tree": asdict(tree)})

    def differential_backup(self, current_df: DataFrame) -> BackupSet:
        """Back up all changes since the latest full backup, regardless of earlier differentials.

        The set is recorded only if applying it to the full backup reproduces the current table.
        """
        base_backup = self.store.latest_base()
        if self._checksums not in base_backup.tables:
            raise BrokenBackupChainError(
                f"backup set {base_backup.position} was taken without checksums"
            )
        tree = ChecksumTree(**base_backup.notes["tree"])
        base_df = self.read(base_backup)
        if sorted(current_df.dtypes) != sorted(base_df.dtypes):
            raise SchemaError(
                "the table's columns have changed, so it needs a new full backup"
            )
        with scratch_space(self.store.spark):
            diff_df = stage(
                tree.differences(
                    base_df, self.store.read(base_backup, self._checksums), current_df
                )
            )
            restored_df = apply_differences(base_df, diff_df, tree.key)
            require_same_rows(
                current_df,
                restored_df,
                f"backup set {base_backup.position} with its differential",
            )
            return self.store.add(
                DIFFERENTIAL, {self.name: diff_df}, base=base_backup.set_id
            )

    def restore(self, target: Table, position: int | None = None) -> Version:
        """Verify the backup set at `position` (the latest by default) and restore it to `target`."""
        backups_by_position = {backup.position: backup for backup in self.store.sets()}
        if (
            backup := backups_by_position.get(position or len(backups_by_position))
        ) is None:
            raise NotFoundError(
                f"{self.store.folder} has only {len(backups_by_position)} backup sets"
            )
        if backup.kind == FULL:
            self.store.verify(backup)
            return target.replace(self.read(backup), sets=[backup.position])
        base_backup = next(
            (full for full in self.store.sets(FULL) if full.set_id == backup.base), None
        )
        if base_backup is None or "tree" not in base_backup.notes:
            raise BrokenBackupChainError(
                f"backup set {backup.position} has no full backup to build on"
            )
        self.store.verify(base_backup, backup)
        restored_df = apply_differences(
            self.read(base_backup), self.read(backup), base_backup.notes["tree"]["key"]
        )
        return target.replace(restored_df, sets=[base_backup.position, backup.position])


def create_differential_backup(
    base_df: DataFrame, current_df: DataFrame, key_cols: Sequence[str], folder: str
) -> DataFrame:
    """Take a full backup of `base_df` and a differential of `current_df`, and return the diff."""
    spark = current_df.sparkSession
    backups = LoglessBackups(BackupStore(spark, f"{folder}/logless_backups"))
    backups.full_backup(base_df, key_cols)
    live_table = Table(spark, f"{folder}/current")
    return backups.read(
        backups.differential_backup(live_table.read(live_table.replace(current_df)))
    )
