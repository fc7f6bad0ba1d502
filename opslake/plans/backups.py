"""Storage for backup sets: compressed, immutable copies that are recorded only once complete."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit, substring_index
from pyspark.sql.types import StructType

from opslake.errors import NotFoundError, VerificationError
from opslake.functions.times import timestamp_literal
from opslake.operators.compare import (
    EMPTY_FINGERPRINT,
    Fingerprint,
    fingerprint,
    fingerprint_aggregates,
    compute_fingerprints,
)
from opslake.operators.statistics import count_null_cells, text_bytes
from opslake.session import run_concurrently
from opslake.sources.journal import Journal, Record
from opslake.sources.literals import create_literal_df

FULL, DIFFERENTIAL, LOG = "FULL", "DIFF", "LOG"
_TIME_FIELDS = ("since", "until", "earliest")


@dataclass(frozen=True)
class TableBackupMetadata:
    """The schema and fingerprint of a table, captured during backup."""

    schema: StructType
    fingerprint: Fingerprint

    def matches(self, df: DataFrame) -> bool:
        """Check whether `df` has the recorded row count and checksum. Requires a full scan."""
        return fingerprint(df) == self.fingerprint


@dataclass(frozen=True)
class BackupSet:
    """A single backup. For a differential backup, `base` identifies its full backup.

    A set holds the transactions committed after `since` (or from the start if it is `None`), up
    to and including `until`. Late-arriving records may date back to `earliest`.
    """

    position: int
    set_id: str
    kind: str
    tables: dict[str, TableBackupMetadata]
    copy_only: bool = False
    base: str | None = None
    since: datetime | None = None
    until: datetime | None = None
    earliest: datetime | None = None
    notes: dict[str, Any] = field(default_factory=dict)

    def to_record(self) -> Record:
        """Serialize the backup set to a history record."""
        tables = {
            name: {
                "schema": metadata.schema.jsonValue(),
                **metadata.fingerprint._asdict(),
            }
            for name, metadata in self.tables.items()
        }
        timestamps = {
            name: time.isoformat()
            for name in _TIME_FIELDS
            if (time := getattr(self, name))
        }
        return {**vars(self), "tables": tables, **timestamps}

    @classmethod
    def from_record(cls, record: Record) -> "BackupSet":
        """Deserialize a record produced by `to_record`."""
        tables = {
            name: TableBackupMetadata(
                StructType.fromJson(metadata["schema"]),
                Fingerprint(metadata["row_count"], metadata["checksum"]),
            )
            for name, metadata in record["tables"].items()
        }
        timestamps = {
            name: datetime.fromisoformat(record[name])
            for name in _TIME_FIELDS
            if record.get(name)
        }
        return cls(**{**record, "tables": tables, **timestamps})


def _set_id() -> Column:
    """Extract a row's backup set ID from the directory two levels above its source file."""
    return substring_index(substring_index("_metadata.file_path", "/", -3), "/", 1)


def backup_set_time(backups: Sequence[BackupSet]) -> Column:
    """Return the `until` of each row's set in a single scan of `backups`, which must all have one."""
    entries = (
        item
        for backup in backups
        for item in (lit(backup.set_id), timestamp_literal(backup.until))
    )
    return create_map(*entries)[_set_id()]


class BackupStore:
    """A directory of backup sets for one database."""

    def __init__(self, spark: SparkSession, folder: str, compression: str = "zstd"):
        self.spark = spark
        self.folder = str(folder)
        self._compression = compression
        self._history = Journal(spark, f"{folder}/history")
        self._known: list[BackupSet] = []

    def location(self, set_id: str, table: str) -> str:
        """Return the directory of a table within a backup set."""
        return f"{self.folder}/sets/{set_id}/{table}"

    def add(
        self,
        kind: str,
        tables: Mapping[str, DataFrame],
        dated_by: str | None = None,
        **backup_fields: Any,
    ) -> BackupSet:
        """Write tables as a new backup set, recording it only after all writes complete.

        The minimum timestamp in the `dated_by` column is recorded as `earliest`.
        """
        if invalid_names := [name for name in tables if "/" in name]:
            raise ValueError(
                f"a table's name must be that of a single folder, unlike {invalid_names}"
            )
        position = self._history.last_number() + 1
        set_id = uuid4().hex
        min_timestamp = F.min(dated_by or lit(None)).cast("string").alias("earliest")
        min_timestamps = []

        def write_table(name: str) -> TableBackupMetadata:
            df, observation = tables[name], Observation()
            observed_df = df.observe(
                observation, min_timestamp, *fingerprint_aggregates(df.columns)
            )
            observed_df.write.parquet(
                self.location(set_id, name), compression=self._compression
            )
            metrics = observation.get
            min_timestamps.append(metrics.pop("earliest"))
            return TableBackupMetadata(df.schema, Fingerprint(**metrics))

        table_metadata = dict(
            zip(tables, run_concurrently(self.spark, write_table, tables))
        )
        earliest = min(
            map(datetime.fromisoformat, filter(None, min_timestamps)), default=None
        )
        backup = BackupSet(
            position, set_id, kind, table_metadata, earliest=earliest, **backup_fields
        )
        self._history.add(backup.to_record(), position)
        return backup

    def full_backup(
        self,
        tables: Mapping[str, DataFrame],
        copy_only: bool = False,
        as_of: datetime | None = None,
    ) -> BackupSet:
        """Back up full table snapshots taken at `as_of` or, if omitted, before their log begins.

        A copy-only backup is not used as a base for later differential backups or restores.
        """
        return self.add(FULL, tables, copy_only=copy_only, until=as_of)

    def sets(self, kind: str | None = None) -> list[BackupSet]:
        """List backup sets, oldest first, optionally filtered by `kind`. Records are cached."""
        cached_sets = self._known
        new_positions = range(len(cached_sets) + 1, self._history.last_number() + 1)
        self._known = cached_sets + [
            BackupSet.from_record(self._history.get(position))
            for position in new_positions
        ]
        return [backup for backup in self._known if kind in (None, backup.kind)]

    def latest(self) -> BackupSet:
        """Return the most recent backup set of any kind."""
        record = self._history.last()
        if record is None:
            raise NotFoundError(f"no backup set is recorded in {self.folder}")
        return BackupSet.from_record(record)

    def latest_base(self, not_after: datetime | None = None) -> BackupSet:
        """Return the latest full backup that is neither copy-only nor dated after `not_after`."""
        for backup in reversed(self.sets(FULL)):
            is_too_new = backup.until and not_after and backup.until > not_after
            if not backup.copy_only and not is_too_new:
                return backup
        raise NotFoundError(f"there is no full backup to start from in {self.folder}")

    def read(self, backup: BackupSet, table: str) -> DataFrame:
        """Read a table from a backup set."""
        return self.read_all([backup], table)

    def read_all(self, backups: Sequence[BackupSet], table: str) -> DataFrame:
        """Read a table from several backup sets of the same kind in a single scan."""
        reader = self.spark.read.schema(backups[-1].tables[table].schema)
        return reader.parquet(
            *(self.location(backup.set_id, table) for backup in backups)
        )

    def verify(self, *backups: BackupSet) -> None:
        """Scan the backup sets in full and raise `VerificationError` on a fingerprint mismatch.

        Tables with the same name and schema share a scan, so plan size is independent of set count.
        """
        scan_groups = defaultdict(dict)
        for backup in backups:
            for table, metadata in backup.tables.items():
                scan_groups[table, metadata.schema.json()][backup.set_id] = backup
        if not scan_groups:
            return
        scans = [
            self.read_all([*sets.values()], table)
            for (table, _), sets in scan_groups.items()
        ]
        for ((table, _), sets), fingerprints in zip(
            scan_groups.items(), compute_fingerprints(scans, _set_id())
        ):
            for set_id, backup in sets.items():
                if (
                    fingerprints.get(set_id, EMPTY_FINGERPRINT)
                    != backup.tables[table].fingerprint
                ):
                    raise VerificationError(
                        f"{table} of backup set {backup.position} has changed"
                    )

    def verification_report(self, backup: BackupSet) -> DataFrame:
        """Fully scan each table in a set and report its metrics and whether its fingerprint matches."""

        def compute_metrics(table: str) -> tuple:
            df = self.read(backup, table)
            size_exprs = (count_null_cells(df.schema), text_bytes(df.schema))
            totals = df.agg(*fingerprint_aggregates(df.columns), *size_exprs)
            row_count, checksum, null_count, text_size = totals.first()
            is_verified = (
                Fingerprint(row_count, checksum) == backup.tables[table].fingerprint
            )
            return table, row_count, null_count, text_size, checksum, is_verified

        return create_literal_df(
            self.spark,
            run_concurrently(self.spark, compute_metrics, backup.tables),
            "table_name string, row_count long, null_cells long, text_bytes long, "
            "checksum string, verified boolean",
        )
