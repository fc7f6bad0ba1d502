"""Differential backups, log backups and point-in-time restore for a table with a change log.

See `opslake.operators.changes` for the log format. The highest LSN determines a key's state, but
changes become visible at commit time. Timestamped full backups and differentials therefore also
record each key's latest LSN, which takes precedence over older changes that commit later.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_and,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from opslake.errors import BrokenBackupChainError, NotFoundError
from opslake.functions import is_true
from opslake.functions.times import EPOCH, timestamp_literal, ceil_timestamp
from opslake.operators import changes
from opslake.operators.compare import require_same_rows
from opslake.operators.joins import build_range_filter, skew_join
from opslake.plans.backups import DIFFERENTIAL, FULL, LOG, BackupSet, BackupStore
from opslake.sources import files
from opslake.sources.tables import Table, Version
from opslake.sources.workspace import temporary_stages

LOG_BACKUP_INTERVAL = timedelta(minutes=30)


class TableRecovery:
    """Creates and restores backups of the table `name` in a backup store."""

    def __init__(self, store: BackupStore, name: str, key: Sequence[str]):
        self.store = store
        self._name, self._positions = name, f"{name}_lsns"
        self._key = list(key)

    def read(self, *backups: BackupSet) -> DataFrame:
        """Read the table's data from one or more backup sets of the same kind."""
        return self.store.read_all(backups, self._name)

    def full_backup(
        self, df: DataFrame, as_of: datetime | None = None, log: DataFrame | None = None
    ) -> BackupSet:
        """Back up the whole table, given its initial state or its state at `as_of` in `log`."""
        tables = {self._name: df}
        if as_of is not None:
            if log is None:
                raise ValueError("a dated full backup needs the log that led to it")
            changes_by_key = changes.get_committed_changes(log, as_of).groupBy(
                *self._key
            )
            tables[self._positions] = changes_by_key.agg(F.max("lsn").alias("lsn"))
        return self.store.full_backup(tables, as_of=as_of)

    def _deciding_after(
        self, full_set: BackupSet, candidates_df: DataFrame
    ) -> DataFrame:
        """Return the latest change per key, unless the full backup includes it or a newer one."""
        candidates_df = candidates_df.select(
            "lsn", "op", *full_set.tables[self._name].schema.names
        )
        if self._positions in full_set.tables:
            base_lsns_df = self.store.read(full_set, self._positions)
            candidates_df = candidates_df.unionByName(
                base_lsns_df, allowMissingColumns=True
            )
        precedence = [desc("lsn"), asc_nulls_first("op")]
        return changes.get_latest_changes(candidates_df, self._key, precedence).dropna(
            subset="op"
        )

    def differential_backup(
        self, log: DataFrame, as_of: datetime | None = None
    ) -> BackupSet:
        """Back up the latest change for each key modified since the latest full backup.

        Each change carries its net `effect` (I, U or D), or null if the key's rows are unchanged.
        """
        full_set = self.store.latest_base(as_of)
        last_commit_df = changes.get_commit_times(log).agg(F.max("committed_at"))
        until = as_of or last_commit_df.first()[0] or datetime.min
        with temporary_stages(self.store.spark) as stage:
            latest_df = stage(
                self._deciding_after(
                    full_set, changes.get_committed_changes(log, as_of)
                )
            )
            tables = {
                self._name: _with_change_effect(
                    latest_df, self.read(full_set), self._key
                )
            }
            return self.store.add(
                DIFFERENTIAL, tables, base=full_set.set_id, until=until
            )

    def differential_backups(
        self, log: DataFrame, backup_times: Sequence[datetime]
    ) -> Iterator[BackupSet]:
        """Yield a `differential_backup` for each of `backup_times`.

        The times must be ascending and share one full backup. The log and the full backup are read
        only once, and each differential is written lazily as the iterator advances.
        """
        full_set = self.store.latest_base(backup_times[0])
        columns = ["lsn", "op", *full_set.tables[self._name].schema.names]
        first_index = sum(
            (col("committed_at") > timestamp_literal(as_of)).cast("int")
            for as_of in backup_times
        )
        commits_df = changes.get_commit_times(log).select(
            "txn_id", first_index.alias("_from")
        )
        changes_df = skew_join(log.filter(changes.is_change()), commits_df, ["txn_id"])
        changes_df = changes_df.filter(col("_from") < len(backup_times)).select(
            *columns, "_from"
        )
        if self._positions in full_set.tables:
            base_lsns_df = self.store.read(full_set, self._positions).withColumn(
                "_from", lit(-1)
            )
            changes_df = changes_df.unionByName(base_lsns_df, allowMissingColumns=True)
        # After deduplication, each key has at most one change per backup time.
        key_window = Window.partitionBy(*self._key).orderBy("_from")
        max_prior_lsn = F.max("lsn").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        validity_ranges_df = (
            changes.get_latest_changes(changes_df, [*self._key, "_from"])
            .withColumn("_takes_over", ~is_true(col("lsn") <= max_prior_lsn))
            .filter(col("_takes_over") & isnotnull("op"))
            .withColumn(
                "_until", lead("_from", default=len(backup_times)).over(key_window)
            )
        )
        with temporary_stages(self.store.spark) as stage:
            effects_df = stage(
                _with_change_effect(
                    stage(validity_ranges_df), self.read(full_set), self._key
                )
            )

            def write_differential(index: int, as_of: datetime) -> BackupSet:
                latest_df = effects_df.filter(
                    (col("_from") <= index) & (col("_until") > index)
                )
                tables = {self._name: latest_df.select(*columns, "effect")}
                return self.store.add(
                    DIFFERENTIAL, tables, base=full_set.set_id, until=as_of
                )

            yield from (
                write_differential(index, as_of)
                for index, as_of in enumerate(backup_times)
            )

    def differences(self, *differentials: BackupSet) -> DataFrame:
        """Return, per backup set, the `op` and values of each key that differs from its base."""
        changed_df = self.read(*differentials).filter(isnotnull("effect"))
        value_columns = [
            name
            for name in changed_df.columns
            if name not in ("lsn", "op", "effect", *self._key)
        ]
        value_exprs = [
            when(~changes.is_delete(), col(name)).alias(name) for name in value_columns
        ]
        return changed_df.select(*self._key, col("effect").alias("op"), *value_exprs)

    def check_differential(
        self, differential: BackupSet, current_df: DataFrame
    ) -> None:
        """Raise unless applying the differential to its full backup reproduces `current_df`."""
        (full_set,) = (
            backup
            for backup in self.store.sets(FULL)
            if backup.set_id == differential.base
        )
        rebuilt_df = changes.apply_changes(
            self.read(full_set), self.differences(differential), self._key
        )
        require_same_rows(
            current_df, rebuilt_df, f"backup set {differential.position} with its base"
        )

    def backed_up_log(self) -> DataFrame:
        """Read the records of all log backups, with `committed_at` and `backup_time`."""
        log_sets = self.store.sets(LOG)
        if not log_sets:
            raise NotFoundError(f"there is no log backup in {self.store.folder}")
        return self.store.read_all(log_sets, self._name)

    def changes_backed_up_at(self, backup_time: datetime) -> DataFrame:
        """Read the changes for one scheduled `backup_time`, which the files are clustered by."""
        is_in_backup = col("backup_time") == timestamp_literal(backup_time)
        return self.backed_up_log().filter(is_in_backup & changes.is_change())

    def backed_up_until(self) -> datetime | None:
        """Return the end time of the latest log backup, or None if there is none."""
        return max((backup.until for backup in self.store.sets(LOG)), default=None)

    def log_backup(
        self,
        log: DataFrame,
        until: datetime,
        since: datetime | None = None,
        interval: timedelta = LOG_BACKUP_INTERVAL,
    ) -> BackupSet:
        """Write one backup set with all log records due by `until` that are not yet backed up.

        A whole transaction belongs to the first backup scheduled at or after its commit. A
        late-arriving record goes into the next set but keeps its original backup time. Pass
        `since` to start a chain at a full backup or differential instead of the last log backup.
        """
        until -= (until - EPOCH) % interval
        commits_df = self._commit_times(log).filter(
            col("committed_at") <= timestamp_literal(until)
        )
        if since is not None:
            commits_df = commits_df.filter(
                col("committed_at") > timestamp_literal(since)
            )
        scheduled_df = commits_df.withColumn(
            "backup_time", ceil_timestamp("committed_at", interval)
        )
        pending_df = self.retained_log(skew_join(log, scheduled_df, ["txn_id"]))
        rebalanced_df = pending_df.hint("rebalance", "backup_time")
        sorted_df = rebalanced_df.sortWithinPartitions("backup_time", "lsn")
        start = max(filter(None, (since, self.backed_up_until())), default=None)
        return self.store.add(
            LOG,
            {self._name: sorted_df},
            dated_by="committed_at",
            since=start,
            until=until,
        )

    def _commit_times(self, log: DataFrame) -> DataFrame:
        """Return commit times, including backed-up commits that late-arriving changes may need."""
        if self.backed_up_until():
            backed_up_df = self.backed_up_log().filter(
                build_range_filter(log, "txn_id")
            )
            log = log.unionByName(backed_up_df.select(*log.columns))
        return changes.get_commit_times(log)

    def retained_log(self, log: DataFrame) -> DataFrame:
        """Return the deduplicated log records that are not yet in any log backup."""
        if self.backed_up_until():
            backed_up_df = self.backed_up_log().filter(build_range_filter(log, "lsn"))
            log = log.join(backed_up_df, "lsn", "anti").select(*log.columns)
        return log.distinct()

    def chain_to(self, stop_at: datetime) -> list[BackupSet]:
        """Return the restore chain for `stop_at`: latest full backup, differential and log sets."""
        full_set = self.store.latest_base(stop_at)
        differentials = [
            backup
            for backup in self.store.sets(DIFFERENTIAL)
            if backup.base == full_set.set_id and backup.until <= stop_at
        ]
        base = max(
            differentials,
            key=lambda backup: (backup.until, backup.position),
            default=full_set,
        )

        def is_needed(log_set: BackupSet) -> bool:
            # A set written after the base may contain late-arriving records that the base missed.
            is_after_base = (
                base.until is None
                or log_set.until > base.until
                or log_set.position > base.position
            )
            starts_before_stop = log_set.since is None or log_set.since < stop_at
            return is_after_base and (
                starts_before_stop or (log_set.earliest or datetime.max) <= stop_at
            )

        return [
            full_set,
            *([base] if differentials else []),
            *filter(is_needed, self.store.sets(LOG)),
        ]

    def restore(
        self, stop_at: datetime, target: Table, chain: Sequence[BackupSet] | None = None
    ) -> Version:
        """Restore the table to `stop_at` using only verified backups, and publish it atomically."""
        full_set, *later_sets = chain = chain or self.chain_to(stop_at)
        _validate_backup_chain(chain, stop_at)
        for backup in chain:
            if not files.exists(
                self.store.spark, self.store.location(backup.set_id, self._name)
            ):
                raise BrokenBackupChainError(
                    f"the files of backup set {backup.position} are missing"
                )
        self.store.verify(*chain)
        change_dfs = [
            self.read(backup) for backup in later_sets if backup.kind == DIFFERENTIAL
        ]
        if log_sets := [backup for backup in later_sets if backup.kind == LOG]:
            should_replay = changes.is_change() & (
                col("committed_at") <= timestamp_literal(stop_at)
            )
            change_dfs.append(
                self.store.read_all(log_sets, self._name).filter(should_replay)
            )
        restored_df = self.read(full_set)
        if change_dfs:
            aligned_dfs = [
                df.select("lsn", "op", *restored_df.columns) for df in change_dfs
            ]
            latest_df = self._deciding_after(
                full_set, reduce(DataFrame.unionByName, aligned_dfs)
            )
            restored_df = changes.apply_changes(restored_df, latest_df, self._key)
        set_positions = [backup.position for backup in chain]
        return target.replace(
            restored_df, restored_to=stop_at.isoformat(), sets=set_positions
        )


def _with_change_effect(
    latest_df: DataFrame, base_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add an `effect` column with the net effect of each key's latest change on its base rows."""
    old_rows_df = base_df.select(*key, struct(*base_df.columns).alias("old_row"))
    is_same = col("old_row") == struct(*base_df.columns)
    matched_df = (
        skew_join(old_rows_df, latest_df, key)
        .groupBy(*key, "lsn")
        .agg(((count("*") == 1) & bool_and(is_same)).alias("unchanged"))
    )
    is_new = isnull("unchanged")
    effect = (
        when(changes.is_delete(), when(~is_new, changes.DELETE))
        .when(is_new, changes.INSERT)
        .when(~col("unchanged"), changes.UPDATE)
    )
    compared_df = latest_df.join(matched_df, [*key, "lsn"], "left")
    return compared_df.select(*latest_df.columns, effect.alias("effect"))


def _validate_backup_chain(chain: Sequence[BackupSet], stop_at: datetime) -> None:
    full_set, *later_sets = chain
    if full_set.kind != FULL:
        raise BrokenBackupChainError("a restore must start from a full backup")
    covered_until = full_set.until or datetime.min
    for backup in later_sets:
        if backup.kind == LOG:
            if (
                backup.since is not None
                and backup.since > covered_until
                and covered_until < stop_at
            ):
                raise BrokenBackupChainError(
                    f"the log before backup set {backup.position} is missing"
                )
        elif backup.base != full_set.set_id:
            raise BrokenBackupChainError(
                f"backup set {backup.position} belongs to another full backup"
            )
        elif backup.until > stop_at:
            raise BrokenBackupChainError(
                f"backup set {backup.position} was taken after {stop_at}"
            )
        covered_until = max(covered_until, backup.until)
    if covered_until < stop_at:
        raise BrokenBackupChainError(f"the backups do not reach {stop_at}")


def log_backup_summary(backed_up_df: DataFrame, retained_df: DataFrame) -> DataFrame:
    """Summarize changes and transactions by backup time, which is null for retained records."""
    return (
        backed_up_df.unionByName(retained_df, allowMissingColumns=True)
        .filter(changes.is_change())
        .groupBy("backup_time")
        .agg(
            count("*").alias("change_count"),
            count_distinct("txn_id").alias("txn_count"),
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
        )
    )
