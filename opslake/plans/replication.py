"""Batch replication: distribute full snapshots, or merge changes from multiple sites.

For replicas that consume a change stream, see `opslake.streaming.replicas`.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    first,
    lit,
    row_number,
    struct,
    when,
)

from opslake.errors import VerificationError
from opslake.operators import changes
from opslake.operators.compare import Fingerprint, fingerprint
from opslake.operators.statistics import size_aggregates
from opslake.plans.backups import BackupSet, BackupStore
from opslake.session import run_concurrently
from opslake.sources.journal import Journal
from opslake.sources.tables import Table
from opslake.sources.workspace import stage


class Subscriber:
    """A site's replicas of the published articles, and its synchronization history."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.name = name
        self.history = Journal(spark, f"{folder}/synchronizations")
        self._spark = spark
        self._folder = folder

    def article(self, name: str) -> Table:
        """Return the site's replica of an article."""
        return Table(self._spark, f"{self._folder}/articles/{name}")


class Publication:
    """Tables and views that are written out once per run and copied by every subscriber."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._snapshots = BackupStore(spark, folder)

    def publish(self, articles: Mapping[str, DataFrame]) -> BackupSet:
        """Write the schema and rows of all articles as the next snapshot."""
        return self._snapshots.full_backup(articles, copy_only=True)

    def synchronize(self, *subscribers: Subscriber) -> None:
        """Overwrite each subscriber's replicas with the latest snapshot, skipping missed ones."""
        snapshot = self._snapshots.latest()

        def sync_subscriber(subscriber: Subscriber) -> None:
            if (subscriber.history.last() or {}).get("snapshot") == snapshot.set_id:
                return
            row_counts = {
                name: subscriber.article(name)
                .replace(self._snapshots.read(snapshot, name))
                .rows
                for name in snapshot.tables
            }
            subscriber.history.add({"snapshot": snapshot.set_id, "rows": row_counts})

        run_concurrently(self._spark, sync_subscriber, subscribers)


def measure_replicas(
    subscribers: Sequence[Subscriber], articles: Sequence[str], key: str
) -> DataFrame:
    """Return the row count, distinct key count and text bytes per subscriber and article."""

    def measure_replica(subscriber: Subscriber, article: str) -> DataFrame:
        replica_df = subscriber.article(article).read()
        return replica_df.agg(
            lit(subscriber.name).alias("subscriber"),
            lit(article).alias("article"),
            *size_aggregates(replica_df.schema, key),
        )

    stats_dfs = [
        measure_replica(subscriber, article)
        for subscriber in subscribers
        for article in articles
    ]
    return reduce(DataFrame.unionByName, stats_dfs)


def resolve_site_conflicts(
    committed_df: DataFrame, columns: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Return the latest committed change per key and site, with `wins` and `conflict` flags.

    Sites conflict if their final values for a key differ, or if only some of them delete it.
    """
    candidates_df = changes.get_latest_changes(committed_df, [*key, "site"])
    value_exprs = {
        name: when(~changes.is_delete(), col(name))
        for name in columns
        if name not in key
    }
    # Each window partition has at most one row per site, however often the key was changed.
    key_window = Window.partitionBy(*key)
    precedence_window = key_window.orderBy(*changes.timestamp_precedence())
    final_state = struct(changes.is_delete(), *value_exprs)
    return (
        candidates_df.withColumns(value_exprs)
        .withColumn("wins", row_number().over(precedence_window) == 1)
        .withColumn(
            "conflict", final_state != first(final_state).over(precedence_window)
        )
        .withColumn("conflict", bool_or("conflict").over(key_window))
        .withColumn("site_count", count("*").over(key_window).cast("int"))
    )


def merge_sites(
    snapshot: DataFrame,
    log: DataFrame,
    key: Sequence[str],
    sites: Sequence[Table],
    conflicts_table: Table,
) -> DataFrame:
    """Merge the winning changes into every site, and save the conflict losers for review.

    A site that does not exist yet starts from the snapshot. Returns the merge decision per key.
    """
    spark = snapshot.sparkSession
    candidates_df = stage(
        resolve_site_conflicts(
            changes.get_committed_changes(log), snapshot.columns, key
        )
    )
    winners_df = candidates_df.filter("wins")
    conflicts_table.replace(
        candidates_df.filter(col("conflict") & ~col("wins")).select(*log.columns)
    )

    def merge_into(site: Table) -> Fingerprint:
        base_df = site.read() if site.exists() else snapshot
        return fingerprint(
            site.read(site.replace(changes.apply_changes(base_df, winners_df, key)))
        )

    if len(set(run_concurrently(spark, merge_into, sites))) > 1:
        raise VerificationError(
            "the sites differ in rows that the log does not explain"
        )
    existing_keys_df = snapshot.select(*key, lit(True).alias("existed")).distinct()
    return merge_decisions(
        winners_df.join(existing_keys_df, list(key), "left"), snapshot.columns, key
    )


def merge_decisions(
    winners_df: DataFrame, columns: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Derive the `action` of each `resolve_site_conflicts` winner from its `op` and `existed`."""
    upsert = when(col("existed"), "update").otherwise("insert")
    action = when(changes.is_delete(), "delete").otherwise(upsert)
    return winners_df.select(
        *key,
        action.alias("action"),
        col("site").alias("winning_site"),
        col("lsn").alias("winning_lsn"),
        "site_count",
        "conflict",
        *(name for name in columns if name not in key),
    )
