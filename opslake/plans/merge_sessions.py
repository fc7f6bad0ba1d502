"""Incremental merge replication, where each session exchanges only unmerged changes.

A version vector tracks how far each site's changes have been merged. A session reads the committed
changes past that point, resolves conflicts within that batch, and applies the winners to the sites.
A later change can therefore overwrite an earlier session's result, but never conflicts with it.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, desc, greatest, lit, when

from opslake.errors import VerificationError
from opslake.functions.times import timestamp_literal
from opslake.operators import changes
from opslake.operators.joins import build_range_filter, hint_shuffle_if_large, skew_join
from opslake.plans.replication import merge_decisions, resolve_site_conflicts
from opslake.session import run_concurrently
from opslake.sources.journal import Journal
from opslake.sources.tables import Table
from opslake.sources.workspace import scratch_space, stage
from opslake.streaming.replicas import Article, Replica
from opslake.streaming.sinks import BatchTable, sorted_by, with_batch_id


class Progress(NamedTuple):
    """Merge watermark: the log is read through `lsn` and merged for commits `before` an ISO time.

    Both bounds are needed: a transaction may commit long after its changes were logged, and a site
    with a lagging clock may log a commit with a timestamp that has already been merged. No commits
    are pending at or below the `settled` LSN, so later sessions need not search that range.
    """

    before: str
    lsn: int
    settled: int

    def has_read(self) -> Column:
        """Return a predicate matching records at or below the LSN watermark."""
        return col("lsn") <= self.lsn

    def covers(self) -> Column:
        """Return a predicate matching commit records within both the LSN and time bounds."""
        return self.has_read() & (col("ts") < lit(self.before).cast("timestamp_ntz"))

    def advanced(self, log: DataFrame, before: datetime) -> "Progress":
        """Return the watermark after merging everything committed before a later cutoff."""
        is_pending = (col("op") == changes.COMMIT) & (
            col("ts") >= timestamp_literal(before)
        )
        end_lsn = greatest(F.max("lsn"), lit(self.lsn))
        settled_lsn = coalesce(F.min(when(is_pending, col("lsn"))) - 1, end_lsn)
        log_tail_df = log.filter(col("lsn") > self.settled)
        return Progress(
            before.isoformat(), *log_tail_df.agg(end_lsn, settled_lsn).first()
        )


INITIAL_PROGRESS = Progress(datetime.min.isoformat(), -(2**63), -(2**63))


def get_unmerged_changes(
    log: DataFrame,
    vector: Mapping[str, Progress],
    default_progress: Progress,
    target: Progress,
) -> DataFrame:
    """Return the changes covered by `target` but not yet by their site's watermark.

    Sites missing from `vector` use `default_progress`. The log scan is limited to the `txn_id`
    ranges of transactions with new records.
    """
    watermarks = sorted({*vector.values(), default_progress, target})
    is_commit = col("op") == changes.COMMIT
    is_new = (is_commit & target.covers() & ~watermarks[0].covers()) | ~watermarks[
        0
    ].has_read()
    new_records_df = log.filter((col("lsn") > watermarks[0].settled) & is_new)
    pruned_log_df = log.filter(build_range_filter(new_records_df, "txn_id"))
    flag_columns = {
        watermark: f"_committed_{index}" for index, watermark in enumerate(watermarks)
    }
    commit_aggs = (
        bool_or(watermark.covers()).alias(flag)
        for watermark, flag in flag_columns.items()
    )
    commits_df = pruned_log_df.filter(is_commit).groupBy("txn_id").agg(*commit_aggs)

    def is_covered_by(watermark: Progress) -> Column:
        return col(flag_columns[watermark]) & watermark.has_read()

    is_merged = is_covered_by(default_progress)
    for site, watermark in vector.items():
        is_merged = when(col("site") == site, is_covered_by(watermark)).otherwise(
            is_merged
        )
    # Both sides grow with the log, so avoid a broadcast join.
    flagged_df = skew_join(
        pruned_log_df.filter(changes.is_change()), commits_df.hint("merge"), ["txn_id"]
    )
    return flagged_df.filter(is_covered_by(target) & ~is_merged).select(*log.columns)


class MergeSessions:
    """Synchronizes sites initialized from one `snapshot` by merging the changes in a `log`.

    Each site stores only the winning changes it receives, until enough accumulate; see `Replica`.
    """

    def __init__(
        self,
        snapshot: DataFrame,
        log: DataFrame,
        key: Sequence[str],
        sites: Sequence[str],
        folder: str,
    ):
        spark = self._spark = log.sparkSession
        self._snapshot = snapshot
        self._log = log
        self._key = key
        self._folder = folder
        batch_schema = with_batch_id(log.schema)
        article = Article(batch_schema, key, precedence=[desc("batch_id")])
        self.sites = {
            name: Replica(spark, f"{folder}/sites/{name}", article) for name in sites
        }
        sort_by_session = sorted_by("batch_id")
        self._winners = BatchTable(
            spark, f"{folder}/winners", batch_schema, merge=sort_by_session
        )
        self._losers = BatchTable(spark, f"{folder}/conflicts", batch_schema)
        self._finished = Journal(spark, f"{folder}/finished")

    def last_session(self) -> int:
        """Return the number of the last completed session, or 0 if there is none."""
        return self._finished.last_number()

    def version_vector(self) -> dict[str, Progress]:
        """Return the merge watermark of each site."""
        stored_vector = (self._finished.last() or {}).get("vector", {})
        return {site: Progress(*watermark) for site, watermark in stored_vector.items()}

    def _contest(self, session_number: int) -> Table:
        return Table(self._spark, f"{self._folder}/sessions/{session_number}")

    def run(
        self,
        session_number: int,
        before: datetime = datetime.max,
        absent: Collection[str] = (),
        through_lsn: int | None = None,
    ) -> None:
        """Run the given session, merging the changes committed before the cutoff time.

        Rerunning a completed session is a no-op, and an interrupted one resumes from its stored
        decisions. An `absent` site neither sends nor receives changes, and catches up in the next
        session it joins. The log must be complete up to `through_lsn` (by default, its end):
        late-arriving records below that LSN may be skipped.
        """
        if session_number <= (last_completed := self.last_session()):
            return
        if session_number > last_completed + 1:
            raise ValueError(
                f"session {session_number} cannot run before session {last_completed + 1}"
            )
        session_table = self._contest(session_number)
        if not session_table.exists():
            self._decide(session_table, before, absent, through_lsn)
        candidates_df = session_table.read().withColumn("batch_id", lit(session_number))
        self._losers.add(
            candidates_df.filter(col("conflict") & ~col("wins")), session_number
        )
        self._winners.add(candidates_df.filter("wins"), session_number)
        active_replicas = [
            self.sites[name] for name in session_table.notes()["present"]
        ]
        run_concurrently(
            self._spark, lambda site: site.apply(self._winners), active_replicas
        )
        self._finished.add(session_table.notes(), session_number)

    def _decide(
        self,
        session_table: Table,
        before: datetime,
        absent: Collection[str],
        through_lsn: int | None,
    ) -> None:
        """Resolve conflicts, then persist the session's candidate changes and new watermarks."""
        previous_session = self._finished.last() or {
            "goal": INITIAL_PROGRESS,
            "present": list(self.sites),
        }
        progress = Progress(*previous_session["goal"])
        active_sites = sorted(self.sites.keys() - set(absent))
        if before.isoformat() < progress.before or not active_sites:
            raise ValueError(
                f"a session needs a site, and a time not before {progress.before}"
            )
        bounded_log_df = (
            self._log
            if through_lsn is None
            else self._log.filter(f"lsn <= {through_lsn}")
        )
        target = progress.advanced(bounded_log_df, before)
        vector = dict.fromkeys([*self.sites, *absent], progress) | self.version_vector()
        run_concurrently(
            self._spark,
            lambda site: site.initialize(self._snapshot),
            self.sites.values(),
        )
        with scratch_space(self._spark):
            unmerged_df = get_unmerged_changes(self._log, vector, progress, target)
            incoming_df = unmerged_df.filter(~col("site").isin(list(absent)))
            candidates_df = stage(
                resolve_site_conflicts(incoming_df, self._snapshot.columns, self._key)
            )
            replica_keys_df = (
                self.sites[previous_session["present"][0]].read().select(*self._key)
            )
            changed_keys_df = hint_shuffle_if_large(
                candidates_df.select(*self._key), candidates_df.count()
            )
            existing_keys_df = (
                skew_join(replica_keys_df, changed_keys_df, self._key, "semi")
                .distinct()
                .hint("merge")
            )
            session_table.create(
                candidates_df.join(
                    existing_keys_df.withColumn("existed", lit(True)),
                    [*self._key],
                    "left",
                ),
                goal=target,
                present=active_sites,
                vector={
                    site: watermark if site in absent else target
                    for site, watermark in vector.items()
                },
            )

    def decisions(self, session_number: int) -> DataFrame:
        """Return the winning site and action for each key in a session; see `merge_decisions`."""
        winners_df = self._contest(session_number).read().filter("wins")
        decisions_df = merge_decisions(winners_df, self._snapshot.columns, self._key)
        return decisions_df.select(lit(session_number).alias("session_number"), "*")

    def conflicts(self) -> DataFrame:
        """Return the changes that lost conflict resolution, with their `session_number`."""
        return self._losers.read().withColumnRenamed("batch_id", "session_number")

    def verify(self) -> None:
        """Fully scan the sites that took part in the last session, and raise if they differ."""
        active_replicas = [
            self.sites[name]
            for name in (self._finished.last() or {}).get("present", ())
        ]
        if len(set(run_concurrently(self._spark, Replica.digest, active_replicas))) > 1:
            raise VerificationError(
                f"the sites differ after session {self.last_session()}"
            )
