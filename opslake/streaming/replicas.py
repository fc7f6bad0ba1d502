"""Keep table replicas up to date from a change log stream.

A distributor buffers changes until their commit record arrives and then releases them. Each replica
applies the released changes independently. A replica is stored as a base snapshot plus the latest
change for each key modified since, so a batch writes only its delta. Once enough changes accumulate
they are compacted into a new base. Deletes are retained there as tombstones, so an older change
that arrives late cannot restore a deleted row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opslake.errors import SchemaError
from opslake.functions import is_true
from opslake.operators import changes
from opslake.operators.compare import Fingerprint, fingerprint, row_hash
from opslake.operators.constraints import enforce_key
from opslake.operators.joins import build_range_filter, hint_shuffle_if_large, skew_join
from opslake.session import run_concurrently
from opslake.sources.tables import Table
from opslake.sources.workspace import temporary_stages
from opslake.streaming.runner import CONTINUOUSLY, Pacing, start_batches
from opslake.streaming.sinks import BatchTable, MergeFunction, sorted_by, with_batch_id

# Compact once changes exceed this fraction of the base row count, to limit write amplification.
COMPACTION_RATIO = 0.5


@dataclass(frozen=True, eq=False)
class Article:
    """Replication settings for a table: log schema, key, change filter and conflict precedence."""

    log_schema: StructType
    key: Sequence[str]
    where: Column | bool = True
    precedence: Sequence[Column] | None = None

    def __post_init__(self) -> None:
        if not self.key:
            raise SchemaError("a table cannot be replicated without a declared key")

    def deciding(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change for each key according to `precedence`."""
        return changes.get_latest_changes(changes_df, self.key, self.precedence)


class Distributor:
    """Matches changes with their commit records, regardless of arrival order.

    Changes from a rolled-back transaction move from `held` to `withdrawn`. That table is read only
    if the transaction also has a commit record, which takes precedence whenever it arrives.
    """

    def __init__(self, spark: SparkSession, folder: str, article: Article):
        self._spark = spark
        self._folder = folder
        self._article = article
        sort_by_txn = sorted_by("txn_id")
        self._endings = BatchTable(
            spark,
            f"{folder}/commits",
            "txn_id long, is_rollback boolean",
            merge=sort_by_txn,
        )
        self.held = BatchTable(
            spark, f"{folder}/held", article.log_schema, merge=self._still_open
        )
        self.withdrawn = BatchTable(
            spark, f"{folder}/withdrawn", article.log_schema, merge=sort_by_txn
        )
        self.released = BatchTable(
            spark,
            f"{folder}/released",
            with_batch_id(article.log_schema),
            merge=lambda df: article.deciding(df).orderBy("batch_id"),
        )

    def _still_open(self, pending_df: DataFrame) -> DataFrame:
        outcomes_df = self._endings.read().filter(
            build_range_filter(pending_df, "txn_id")
        )
        return skew_join(pending_df, outcomes_df, ["txn_id"], "anti").orderBy(
            "txn_id", "lsn"
        )

    def receive(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a batch of log records, reading only history in its transaction ID ranges."""

        def filter_by_txn(df: DataFrame, transactions_df: DataFrame) -> DataFrame:
            return skew_join(df, transactions_df, ["txn_id"], "semi")

        in_txn_range = build_range_filter(batch_df, "txn_id") if batch_id else lit(True)
        op = col("op")
        is_rollback = is_true(col("is_rollback"))
        new_outcomes_df = batch_df.filter(op.isin(changes.COMMIT, changes.ROLLBACK))
        new_outcomes_df = new_outcomes_df.select(
            "txn_id", (op == changes.ROLLBACK).alias("is_rollback")
        )
        self._endings.add(new_outcomes_df.distinct(), batch_id)
        outcomes_df = self._endings.read().filter(in_txn_range)
        pending_df = self.held.read().filter(in_txn_range)
        new_changes_df = batch_df.filter(changes.is_change() & self._article.where)
        committed_df, rolled_back_df = (
            filter_by_txn(new_changes_df, outcomes_df.filter(condition)).unionByName(
                filter_by_txn(pending_df, new_outcomes_df.filter(condition))
            )
            for condition in (~is_rollback, is_rollback)
        )
        overriding_commits_df = filter_by_txn(
            new_outcomes_df.filter(~is_rollback), outcomes_df.filter(is_rollback)
        )
        if self.withdrawn.stored_rows() and not overriding_commits_df.isEmpty():
            committed_df = committed_df.unionByName(
                filter_by_txn(
                    self.withdrawn.read().filter(in_txn_range), overriding_commits_df
                )
            )
        released_df = self._article.deciding(committed_df).withColumn(
            "batch_id", lit(batch_id)
        )
        # Write these first, so each change is persisted before compaction of `held` can drop it.
        writes = [(self.released, released_df), (self.withdrawn, rolled_back_df)]
        run_concurrently(
            self._spark, lambda write: BatchTable.add(*write, batch_id), writes
        )
        self.held.add(
            skew_join(new_changes_df, outcomes_df, ["txn_id"], "anti"), batch_id
        )

    def uncommitted(self) -> DataFrame:
        """Return changes whose transaction has neither committed nor rolled back."""
        return skew_join(
            self.held.read(), self._endings.read(), ["txn_id"], "anti"
        ).distinct()

    def start(
        self,
        log_df: DataFrame,
        replicas: Sequence["Replica"],
        options: Pacing = CONTINUOUSLY,
    ) -> StreamingQuery:
        """Start or resume replication to `replicas`. Omitted replicas can catch up at any time."""

        def distribute_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_stages(self._spark) as stage:
                self.receive(stage(batch_df), batch_id)
            run_concurrently(
                self._spark, lambda replica: replica.catch_up(self), replicas
            )

        run_concurrently(self._spark, lambda replica: replica.catch_up(self), replicas)
        return start_batches(log_df, distribute_batch, self._folder, options)


class Replica:
    """One site's copy of a replicated table.

    The `base` table uses the log schema, with a null `op` for rows that have never been changed.
    """

    def __init__(self, spark: SparkSession, folder: str, article: Article):
        self._article = article
        self.base = Table(spark, f"{folder}/base")
        self._changed = BatchTable(
            spark, f"{folder}/changed", article.log_schema, article.deciding
        )
        self.set_aside = Table(spark, f"{folder}/set_aside")

    def initialize(self, snapshot_df: DataFrame, keyed: bool = False) -> None:
        """Write the initial snapshot unless the replica is already initialized.

        If `keyed`, keep one row per non-null key and quarantine the rest in `set_aside`.
        """
        if self.base.exists():
            return
        if keyed:
            snapshot_df, rejected_df = enforce_key(snapshot_df, self._article.key)
            self.set_aside.replace(rejected_df)
        self.base.create(
            snapshot_df.to(self._article.log_schema.toNullable()),
            columns=snapshot_df.columns,
        )

    def catch_up(self, distributor: Distributor) -> None:
        """Apply all changes released by the distributor since the last call as a single batch."""
        self.apply(distributor.released)

    def apply(self, changes_table: BatchTable) -> None:
        """Apply the batches added since the last call, each holding the latest change per key."""
        applied_batch_id = self._changed.last_batch()
        latest_batch_id = changes_table.last_batch()
        if latest_batch_id > applied_batch_id:
            is_unapplied = col("batch_id").between(
                applied_batch_id + 1, latest_batch_id
            )
            unapplied_df = changes_table.read().filter(is_unapplied)
            is_single_batch = latest_batch_id == applied_batch_id + 1
            self._changed.add(
                (
                    unapplied_df
                    if is_single_batch
                    else self._article.deciding(unapplied_df)
                ),
                latest_batch_id,
            )
        base_version = self.base.version()
        if self._changed.stored_rows() > COMPACTION_RATIO * base_version.rows:
            # Compaction is idempotent, so a failure between these two steps only repeats it.
            self.base.replace(self._with_deletes(), **base_version.notes)
            self._changed.clear()

    def _with_deletes(self, project: MergeFunction = lambda df: df) -> DataFrame:
        changes_df = self._changed.read()
        key = self._article.key
        version = self.base.version()
        base_df = self.base.read(version)
        changed_keys_df = hint_shuffle_if_large(
            changes_df.select(*key), self._changed.stored_rows()
        )
        if version.number > 1:
            compacted_changes_df = skew_join(
                base_df.dropna(subset="op"), changed_keys_df, key, "semi"
            )
            changes_df = self._article.deciding(
                changes_df.unionByName(compacted_changes_df)
            )
        return project(changes_df).unionByName(
            skew_join(project(base_df), changed_keys_df, key, "anti")
        )

    def read(self, provenance: Mapping[str, str] | None = None) -> DataFrame:
        """Return the table as of the last complete batch, with `provenance` columns from the log."""
        provenance_columns = [
            col(source).alias(name) for name, source in (provenance or {}).items()
        ]
        active_df = self._with_deletes().filter(~is_true(changes.is_delete()))
        return active_df.select(*self.base.notes()["columns"], *provenance_columns)

    def digest(self) -> Fingerprint:
        """Fingerprint the output of `read` to compare replicas. Base rows are shuffled as hashes."""
        hash_column = (
            row_hash(self.base.notes()["columns"]).cast("bigint").alias("_hash")
        )
        # Materialize the hashes, or Spark defers computing them until after the join.
        with temporary_stages(self.base.spark) as stage:
            hashed_df = self._with_deletes(
                lambda df: stage(df.select(*self._article.key, "op", hash_column))
            )
            return fingerprint(
                hashed_df.filter(~is_true(changes.is_delete())).select("_hash")
            )
