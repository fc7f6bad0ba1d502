"""Manifest of individual log backups, including those batched into a single backup set."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from opslake.errors import VerificationError
from opslake.functions.numbers import null_to_zero
from opslake.functions.times import timestamp_literal, add_micros
from opslake.operators import changes
from opslake.operators.compare import row_hash
from opslake.operators.statistics import text_bytes
from opslake.plans.backups import LOG, BackupSet
from opslake.plans.recovery import TableRecovery
from opslake.sources.tables import Table

_MANIFEST_SCHEMA = (
    "position int, backup_time timestamp_ntz, record_count long, checksum decimal(38,0), "
    "change_count long, text_bytes long"
)


def _hash_records(log_df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    checksum = row_hash(log_df.columns).alias("checksum")
    return log_df.select(
        "backup_time", lit(1).alias("record_count"), checksum, *extra_cols
    )


class LogManifest:
    """Tracks a record count and checksum per set and scheduled `backup_time`, including empty backups.

    `change_count` and `text_bytes` measure the data change records for a table with the given `schema`.
    """

    def __init__(self, recovery: TableRecovery, schema: StructType):
        self._recovery, self._schema = recovery, schema
        self.table = Table(
            recovery.store.spark, f"{recovery.store.folder}/log_manifest"
        )

    def record(self, interval: timedelta) -> None:
        """Append entries for log backup sets not yet in the manifest; each must have a start time."""
        if not self.table.exists():
            self.table.declare(_MANIFEST_SCHEMA)
        last_position = self.table.notes().get("position", 0)
        if new_sets := [
            backup
            for backup in self._recovery.store.sets(LOG)
            if backup.position > last_position
        ]:
            entries = reduce(
                DataFrame.union,
                (self._entries(backup, interval) for backup in new_sets),
            )
            self.table.append(entries, position=new_sets[-1].position)

    def _entries(self, backup: BackupSet, interval: timedelta) -> DataFrame:
        offset_micros = -col("id") * (interval // timedelta(microseconds=1))
        scheduled_times = self.table.spark.range(
            -((backup.since - backup.until) // interval)
        ).select(
            add_micros(timestamp_literal(backup.until), offset_micros).alias(
                "backup_time"
            )
        )
        data_cols = self._schema.names
        return (
            _hash_records(self._recovery.read(backup), ["op", *data_cols])
            .withColumns(
                {name: when(changes.is_change(), col(name)) for name in data_cols}
            )
            .unionByName(scheduled_times, allowMissingColumns=True)
            .groupBy("backup_time")
            .agg(
                lit(backup.position).alias("position"),
                *(
                    null_to_zero(F.sum(name)).alias(name)
                    for name in ("record_count", "checksum")
                ),
                count_if(changes.is_change()).alias("change_count"),
                text_bytes(self._schema),
            )
        )

    def verify(self, backup_sets: Sequence[BackupSet]) -> None:
        """Verify backup sets against the manifest, raising with the time of the earliest mismatch."""
        if not backup_sets:
            return
        expected_df = self.table.read().filter(
            col("position").isin([backup.position for backup in backup_sets])
        )
        negated_df = expected_df.select(
            "backup_time", -col("record_count"), -col("checksum")
        )
        is_mismatch = (F.sum("record_count") != 0) | (F.sum("checksum") != 0)
        combined_df = _hash_records(self._recovery.read(*backup_sets)).union(negated_df)
        mismatches = (
            combined_df.groupBy("backup_time")
            .agg(is_mismatch.alias("differs"))
            .filter("differs")
        )
        if first_mismatch := mismatches.orderBy("backup_time").first():
            raise VerificationError(
                f"the log backup of {first_mismatch.backup_time} has changed"
            )
