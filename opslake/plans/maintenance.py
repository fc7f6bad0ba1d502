"""Resumable weekly maintenance plan for a table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from opslake.functions.numbers import null_to_zero
from opslake.operators.constraints import find_invalid_keys
from opslake.operators.statistics import column_statistics
from opslake.plans.backups import BackupStore
from opslake.plans.compaction import rebuilt
from opslake.plans.history import is_expired, purge_history
from opslake.sources.journal import Journal
from opslake.sources.literals import create_literal_df
from opslake.sources.tables import Table


class MaintenancePlan:
    """Checks, rebuilds, analyzes and backs up a stored table, then purges expired backup history.

    Each task writes its output under `folder` and returns its input row count and a result count.
    """

    def __init__(
        self,
        name: str,
        rows: DataFrame,
        key: str,
        backup_history: DataFrame,
        history_cutoff: datetime,
        folder: str,
    ):
        self._spark = rows.sparkSession
        self._name = name
        self._rows = rows
        self._key = key
        self._backup_history = backup_history
        self._history_cutoff = history_cutoff
        self._folder = folder
        self.findings = Table(self._spark, f"{folder}/integrity_findings")
        self.rebuilt = Table(self._spark, f"{folder}/{name}")
        self.statistics = Table(self._spark, f"{folder}/statistics/{name}")
        self.backups = BackupStore(self._spark, f"{folder}/backups")
        self.history = Table(self._spark, f"{folder}/backup_history")

    def run(self, run_name: str) -> DataFrame:
        """Execute this run's pending tasks in order, and return the results of all its tasks."""
        tasks = (
            self.check_integrity,
            self.rebuild_index,
            self.update_statistics,
            self.full_backup,
            self.history_cleanup,
        )
        journal = Journal(self._spark, f"{self._folder}/runs/{run_name}")
        for task in tasks[journal.last_number() :]:
            rows_read, result = task()
            journal.add(
                {"task": task.__name__, "rows_read": rows_read, "result": result}
            )
        results = [
            (task_order, record["task"], record["rows_read"], record["result"])
            for task_order, record in enumerate(journal.records(), start=1)
        ]
        schema = "task_order int, task string, rows_read long, result long"
        return create_literal_df(self._spark, results, schema)

    def check_integrity(self) -> tuple[int, int]:
        """Record null and duplicate keys, and count the affected rows."""
        invalid_keys = self.findings.read(
            self.findings.replace(find_invalid_keys(self._rows, [self._key]))
        )
        return (
            self._rows.count(),
            invalid_keys.agg(null_to_zero(F.sum("row_count"))).first()[0],
        )

    def rebuild_index(self) -> tuple[int, int]:
        """Rewrite the table in key order, and count the rows written."""
        return (
            self._rows.count(),
            self.rebuilt.replace(rebuilt(self._rows, self._key)).rows,
        )

    def update_statistics(self) -> tuple[int, int]:
        """Write column statistics for the rebuilt table, and count its distinct keys."""
        version = self.statistics.replace(column_statistics(self.rebuilt.read()))
        key_stats = (
            self.statistics.read(version)
            .filter(col("column_name") == self._key)
            .first()
        )
        return key_stats.row_count, key_stats.distinct_count

    def full_backup(self) -> tuple[int, int]:
        """Back up the rebuilt table, verify the backup, and count its rows."""
        version = self.rebuilt.version()
        backup = self.backups.full_backup({self._name: self.rebuilt.read(version)})
        self.backups.verify(backup)
        return version.rows, backup.tables[self._name].fingerprint.row_count

    def history_cleanup(self) -> tuple[int, int]:
        """Purge expired sets from the backup history, and count the deleted sets."""
        expired = is_expired(self._history_cutoff)
        deleted_count, retained_count = purge_history(
            self._backup_history, expired, self.history
        )
        return deleted_count + retained_count, deleted_count
