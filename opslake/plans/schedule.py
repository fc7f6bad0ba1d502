"""Scheduled backups: integrity-checked full backups, differentials, logs and a test restore."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, time, timedelta
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from opslake.functions.numbers import null_to_zero
from opslake.functions.times import EPOCH, timestamp_literal
from opslake.operators import changes
from opslake.operators.compare import require_same_rows
from opslake.operators.constraints import ColumnRule
from opslake.operators.statistics import text_bytes
from opslake.plans.backups import (
    DIFFERENTIAL,
    FULL,
    LOG,
    BackupSet,
    BackupStore,
    backup_set_time,
)
from opslake.plans.integrity import check_table
from opslake.plans.log_manifest import LogManifest
from opslake.plans.recovery import LOG_BACKUP_INTERVAL, TableRecovery
from opslake.sources.literals import create_literal_df
from opslake.sources.tables import Table

RESTORE = "RESTORE"
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


@dataclass(frozen=True)
class Timetable:
    """Schedule for each backup kind. A full backup replaces a differential due on the same day."""

    daily_at: time = time(20)
    full_on: Collection[str] = ("sunday",)
    differential_on: Collection[str] = WEEKDAYS
    log_every: timedelta = LOG_BACKUP_INTERVAL

    def __post_init__(self) -> None:
        if invalid_days := {*self.full_on, *self.differential_on} - set(WEEKDAYS):
            raise ValueError(f"{sorted(invalid_days)} are not among {WEEKDAYS}")

    def daily_backups(
        self, start: datetime, end: datetime
    ) -> Iterator[tuple[str, datetime]]:
        """Yield the kind and time of each daily backup in the period. The first is always full."""
        first_run = datetime.combine(start.date(), self.daily_at)
        is_first = True
        for scheduled_at in (
            first_run + timedelta(days) for days in range((end - first_run).days + 1)
        ):
            weekday = WEEKDAYS[scheduled_at.weekday()]
            if scheduled_at >= start and weekday in (
                *self.full_on,
                *self.differential_on,
            ):
                yield (
                    FULL if is_first or weekday in self.full_on else DIFFERENTIAL
                ), scheduled_at
                is_first = False

    def last_log_backup(self, as_of: datetime) -> datetime:
        """Return the latest scheduled log backup time at or before `as_of`."""
        return as_of - (as_of - EPOCH) % self.log_every


class BackupSchedule:
    """Runs scheduled backups of a table defined by its initial `rows` and its change `log`.

    Progress is tracked in the store's history, so an interrupted run can safely be retried.
    """

    def __init__(
        self,
        name: str,
        rows: DataFrame,
        log: DataFrame,
        key: Sequence[str],
        rules: Sequence[ColumnRule],
        folder: str,
    ):
        spark = rows.sparkSession
        self._rows = rows
        self._log = log
        self._key = key
        self._rules = rules
        self.recovery = TableRecovery(
            BackupStore(spark, f"{folder}/backups"), name, key
        )
        self.log_manifest = LogManifest(self.recovery, rows.schema)
        self.checked = Table(spark, f"{folder}/{name}_checked")
        self.findings = Table(spark, f"{folder}/integrity_findings")
        self.restored = Table(spark, f"{folder}/{name}_restored")

    def run(
        self, start: datetime, end: datetime, timetable: Timetable = Timetable()
    ) -> DataFrame:
        """Take the period's pending backups, verify all of its backups, and run a test restore.

        Returns `row_count` and `text_bytes` per `kind` and `as_of`, including empty backups.
        """
        end = timetable.last_log_backup(end)
        store = self.recovery.store
        scheduled = list(timetable.daily_backups(start, end))
        if not scheduled:
            raise ValueError(f"no backup is due from {start} to {end}")
        chain_start = scheduled[0][1]
        completed = {(backup.kind, backup.until) for backup in store.sets()}

        def back_up_log(until: datetime) -> None:
            if until > (self.recovery.backed_up_until() or chain_start):
                self.recovery.log_backup(
                    self._log, until, chain_start, timetable.log_every
                )

        for kind, tasks in groupby(
            (task for task in scheduled if task not in completed), itemgetter(0)
        ):
            backup_times = [as_of for _, as_of in tasks]
            with closing(self._backups(kind, backup_times)) as backups:
                for as_of in backup_times:
                    # Batch overdue log backups into one set, separate from those the restore needs.
                    if (kind, as_of) == scheduled[-1]:
                        back_up_log(timetable.last_log_backup(as_of))
                    next(backups)
        back_up_log(end)
        self.log_manifest.record(timetable.log_every)
        period_backups = [backup for backup in store.sets() if backup.until >= start]
        self.log_manifest.verify(
            [backup for backup in period_backups if backup.kind == LOG]
        )
        store.verify(*period_backups)
        self.recovery.restore(end, self.restored)
        require_same_rows(
            self._table_at(end), self.restored.read(), "the restored table"
        )
        return self._summary(chain_start, end)

    def _backups(
        self, kind: str, backup_times: Sequence[datetime]
    ) -> Iterator[BackupSet]:
        if kind == FULL:
            yield from map(self._checked_full_backup, backup_times)
        else:
            yield from self.recovery.differential_backups(self._log, backup_times)

    def _table_at(self, as_of: datetime) -> DataFrame:
        return changes.replay_log(self._rows, self._log, self._key, as_of)

    def _checked_full_backup(self, as_of: datetime) -> BackupSet:
        """Run an integrity check, then take a full backup.

        Findings are saved as a new version of the findings table and never abort the run.
        """
        self.checked.replace(self._table_at(as_of))
        findings_df = check_table(self.checked, self._key, self._rules)
        self.findings.replace(findings_df, as_of=as_of.isoformat())
        return self.recovery.full_backup(self.checked.read(), as_of, self._log)

    def _summary(self, start: datetime, end: datetime) -> DataFrame:
        def label_records(df: DataFrame, kind: str, as_of: Column) -> DataFrame:
            labels = {"kind": lit(kind), "as_of": as_of, "is_record": lit(1)}
            return df.withColumns(labels).select(*labels, *self._rows.columns)

        spark = self._rows.sparkSession
        recovery = self.recovery
        dfs, group_keys = [
            label_records(self.restored.read(), RESTORE, timestamp_literal(end))
        ], [(RESTORE, end)]
        for kind, read in ((FULL, recovery.read), (DIFFERENTIAL, recovery.differences)):
            latest_by_time = {
                backup.until: backup for backup in recovery.store.sets(kind)
            }
            if backups := [
                backup
                for as_of, backup in latest_by_time.items()
                if start <= as_of <= end
            ]:
                dfs.append(
                    label_records(read(*backups), kind, backup_set_time(backups))
                )
                group_keys += [(kind, backup.until) for backup in backups]
        # Placeholder rows keep empty backups in the summary without counting as records.
        placeholder_rows = [(kind, as_of.isoformat()) for kind, as_of in group_keys]
        placeholders_df = create_literal_df(
            spark, placeholder_rows, "kind string, as_of string"
        )
        dfs.append(
            placeholders_df.withColumn("as_of", col("as_of").cast("timestamp_ntz"))
        )
        daily_stats = (
            reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                dfs,
            )
            .groupBy("kind", "as_of")
            .agg(
                null_to_zero(F.sum("is_record")).alias("row_count"),
                text_bytes(self._rows.schema),
            )
        )
        log_stats = self.log_manifest.table.read().groupBy("backup_time")
        log_stats = log_stats.sum("change_count", "text_bytes").select(lit(LOG), "*")
        return daily_stats.union(log_stats).filter(
            col("as_of").between(timestamp_literal(start), timestamp_literal(end))
        )
