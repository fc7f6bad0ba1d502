"""Job entry points that run the maintenance plans on a directory of exports.

Each job writes under `work_dir`, which defaults to a new directory in the cluster's shared storage.
Pass the same `work_dir` again to resume an earlier run or append to its output.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, time, timedelta
from functools import reduce
from itertools import count
from string import ascii_lowercase
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnotnull,
    lit,
    repeat,
    substring,
    when,
)

from opslake.defaults import (
    HALF_DAY_AGO,
    HISTORY_CUTOFF,
    NOW,
    PEOPLE_KEY,
    PEOPLE_RULES,
    RENAMED_LAST_NAMES,
    SITES,
    SMALL_EDITS,
    SUBSCRIBERS,
    WEEK,
    WEEK_AGO,
    TimeSpec,
    get_reporting_time,
    with_moments,
)
from opslake.functions.text import isin_ignore_case
from opslake.functions.times import timestamp_literal
from opslake.operators import changes
from opslake.operators.ordered import number_rows
from opslake.operators.row_changes import Delete, Update, generate_rows
from opslake.plans import bulk, edits, history, replication, snapshots
from opslake.plans.backups import BackupStore
from opslake.plans.file_edits import RANGE_WIDTH, RangePartitionedTable
from opslake.plans.ingest import TelemetryStore
from opslake.plans.maintenance import MaintenancePlan
from opslake.plans.merge_sessions import MergeSessions
from opslake.plans.recovery import TableRecovery, log_backup_summary
from opslake.plans.schedule import WEEKDAYS, BackupSchedule, Timetable
from opslake.plans.sorted_tables import SecondaryIndex, SortedTable
from opslake.plans.table_statistics import TableStatistics
from opslake.plans.tiled_tables import TiledTable
from opslake.session import run_concurrently
from opslake.sources.delimited import Separators
from opslake.sources.exports import read_export, read_exports
from opslake.sources.schemas import BACKUP_SETS, PEOPLE, PEOPLE_LOG, TELEMETRY, TRACE
from opslake.sources.tables import Table
from opslake.sources.workspace import leaves_no_stages, resolve_work_folder

SEARCHED_TRACE_COLUMNS = (
    "row_id",
    "duration",
    "integer_data",
    "server_name",
    "login_name",
    "text_data",
)
PEOPLE_LOOKUP_KEYS = ("lname", "fname", "state")


def _cutoff_times(spark: SparkSession, days: Sequence[float]) -> list[datetime]:
    now = get_reporting_time(spark)
    return sorted(now - timedelta(days_ago) for days_ago in days)


# Ingestion and export


@leaves_no_stages
def telemetry_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest all telemetry exports by view and day, and return received and stored row counts.

    Rows are deduplicated and late-arriving rows go to their event date's partition, so reports can
    read a few days or servers cheaply. Reloading the same exports adds no rows.
    """
    folder = resolve_work_folder(spark, work_dir)
    store = TelemetryStore(spark, f"{folder}/telemetry")
    load_summaries = run_concurrently(
        spark, lambda view: store.load(data_dir, view), TELEMETRY
    )
    summary_table = Table(spark, f"{folder}/load_accounts")
    return summary_table.read(
        summary_table.replace(reduce(DataFrame.unionByName, load_summaries))
    )


def bulk_copy_round_trip(
    spark: SparkSession,
    data_dir: str,
    field_separator: str = "\t",
    row_separator: str = "\n",
    work_dir: str | None = None,
) -> DataFrame:
    """Copy the people table to a second table through delimited text files.

    The round trip is lossless. The target is truncated first, and the load is rejected if its row
    count differs from the export's.
    """
    folder = resolve_work_folder(spark, work_dir)
    separators = Separators(field_separator, row_separator)
    export = bulk.export_text(
        read_export(spark, data_dir, PEOPLE), f"{folder}/exports", separators
    )
    target = Table(spark, f"{folder}/people_copy")
    return target.read(bulk.reload_from_text(export, target))


@leaves_no_stages
def bulk_query_export(
    spark: SparkSession, data_dir: str, top: int = 100, work_dir: str | None = None
) -> DataFrame:
    """Export the first `top` people, sorted by all columns, as delimited text and read them back."""
    people = read_export(spark, data_dir, PEOPLE)
    sort_cols = [asc_nulls_last(name) for name in people.columns]
    top_df = number_rows(people.orderBy(*sort_cols).limit(top), sort_cols, "position")
    result = top_df.select(col("position").cast("int"), *people.columns)
    return bulk.export_text(
        result, f"{resolve_work_folder(spark, work_dir)}/exports"
    ).read(spark)


def incremental_statistics(
    spark: SparkSession,
    data_dir: str,
    cut_days_ago: Sequence[float] = (7, 1),
    columns: Sequence[str] = SEARCHED_TRACE_COLUMNS,
    work_dir: str | None = None,
) -> DataFrame:
    """Append the trace to a table in batches, updating the table's statistics after each.

    Each batch ends before a cutoff, and the last holds the remaining rows, including those with null
    timestamps. An update reads only its own batch and merges small stored sketches, so its cost is
    independent of table size. Returns cumulative statistics, one row per batch and column.
    """
    trace = read_export(spark, data_dir, TRACE)
    cutoffs = _cutoff_times(spark, cut_days_ago)
    table = Table(spark, f"{resolve_work_folder(spark, work_dir)}/trace_loaded")
    statistics = TableStatistics(table, columns)
    batch_expr = lit(len(cutoffs) + 1)
    for batch_id, cutoff in reversed(list(enumerate(cutoffs, 1))):
        batch_expr = when(
            col("start_time") < timestamp_literal(cutoff), batch_id
        ).otherwise(batch_expr)
    for batch_id in range(1, len(cutoffs) + 2):
        edits.append_load(table, trace.filter(batch_expr == batch_id), batch_id)
        statistics.update()
    return statistics.history.read().drop("table_version")


# Inserts, updates and deletes


def targeted_edits(
    spark: SparkSession,
    data_dir: str,
    script: Mapping[str, Mapping[str, Any]] = SMALL_EDITS,
    range_width: int = RANGE_WIDTH,
    work_dir: str | None = None,
) -> DataFrame:
    """Partition people by ID range and apply small updates and deletes, each as a new version.

    A statement rewrites only the files containing matching rows. Returns the final rows, each with
    its range and the last version that modified that range.
    """
    table = RangePartitionedTable(
        spark, f"{resolve_work_folder(spark, work_dir)}/people_ranged"
    )
    if not table.table.exists():
        table.create(read_export(spark, data_dir, PEOPLE), "people_id", range_width)
    table.run_script(script)
    return table.read()


def bulk_update_delete(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    new_names: Mapping[str, str] = RENAMED_LAST_NAMES,
    renamed_ids: Sequence[int] = (29_740_284, 31_630_639),
    range_name: str = "RENAMED_D",
    deleted_ids: Sequence[int] = (34_546_957, 39_549_000),
) -> DataFrame:
    """Update last names by value and by ID range, delete another ID range, and write the result.

    All statements run in one pass. The version metadata records each one's affected row count.
    """
    people_id = col("people_id")
    updates = [
        Update({"lname": new}, isin_ignore_case("lname", old))
        for old, new in new_names.items()
    ]
    updates.append(Update({"lname": range_name}, people_id.between(*renamed_ids)))
    update_names = (
        f"rename_{letter * repeats}"
        for repeats in count(1)
        for letter in ascii_lowercase
    )
    statements = dict(
        zip(update_names, updates), delete_range=Delete(people_id.between(*deleted_ids))
    )
    table = Table(spark, f"{resolve_work_folder(spark, work_dir)}/people_edited")
    return table.read(
        edits.run_statements(read_export(spark, data_dir, PEOPLE), statements, table)
    )


@leaves_no_stages
def identity_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the log's inserts to a copy of people with new IDs, and return the appended rows.

    IDs continue from the table's maximum in log order, and omitted columns take their defaults.
    """
    people, log = read_exports(spark, data_dir, PEOPLE, PEOPLE_LOG)
    table = Table(spark, f"{resolve_work_folder(spark, work_dir)}/people_numbered")
    if not table.exists():
        table.create(people.withColumn("source_lsn", lit(None).cast("long")))
    inserts = log.filter(col("op") == changes.INSERT)
    incoming_df = inserts.select(
        col("lsn").alias("source_lsn"), "fname", "lname", "phone"
    ).distinct()
    defaults = {"country": "Unknown", "phone": "Unknown"}
    edits.append_with_identity(table, incoming_df, "people_id", "source_lsn", defaults)
    appended_df = table.read().filter(isnotnull("source_lsn"))
    return appended_df.select(
        "people_id", "source_lsn", "fname", "lname", "city", "country", "phone"
    )


def filler_table_load(
    spark: SparkSession,
    data_dir: str,
    replace: bool = False,
    work_dir: str | None = None,
    labels: Sequence[str] = ("first", "second"),
    padding: str = "PAD",
    width: int = 20,
) -> DataFrame:
    """Populate a table from one template row per label, each repeated once per row of people.

    This synthetic data is used to test backups and file growth. It is generated in parallel rather
    than row by row.
    """
    table = Table(spark, f"{resolve_work_folder(spark, work_dir)}/filler")
    table.declare("label string, row_id bigint, filler string", replace)
    filler = substring(repeat(lit(padding), width), 1, width)
    templates = [{"label": label, "filler": filler} for label in labels]
    num_copies = read_export(spark, data_dir, PEOPLE).count()
    return table.read(
        table.append(generate_rows(spark, templates, num_copies, "row_id"))
    )


@with_moments
def history_cleanup(
    spark: SparkSession,
    data_dir: str,
    before: TimeSpec = HISTORY_CUTOFF,
    dropped_databases: Sequence[str] = ("dropped_trial",),
    work_dir: str | None = None,
) -> DataFrame:
    """Write the backup history without old sets or dropped databases, and return a purge summary."""
    backup_sets = read_export(spark, data_dir, BACKUP_SETS)
    expired = history.is_expired(before, dropped_databases)
    history_table = Table(
        spark, f"{resolve_work_folder(spark, work_dir)}/backup_history"
    )
    history.purge_history(backup_sets, expired, history_table)
    return history.purge_summary(backup_sets, expired)


# Data layout


def clustered_rewrite(
    spark: SparkSession,
    data_dir: str,
    key: Sequence[str] = ("lname", "fname"),
    files: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Write people sorted by `key` for efficient lookups, and return each row with its file rank."""
    clustered_table = SortedTable(
        spark, f"{resolve_work_folder(spark, work_dir)}/people_sorted"
    )
    clustered_table.rewrite(read_export(spark, data_dir, PEOPLE), key, files)
    return clustered_table.read_with_file_rank()


def _build_tiled_people(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    files: int,
    work_dir: str | None,
) -> TiledTable:
    tiled_table = TiledTable(
        spark, f"{resolve_work_folder(spark, work_dir)}/people_tiled"
    )
    tiled_table.rewrite(read_export(spark, data_dir, PEOPLE), keys, files)
    return tiled_table


def multi_key_clustering(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = PEOPLE_LOOKUP_KEYS,
    files: int = 128,
    work_dir: str | None = None,
) -> DataFrame:
    """Cluster people for file skipping on any one of the keys, and return each row with its file.

    Sorting only helps lookups on the leading key, and one copy per key would multiply storage.
    """
    return _build_tiled_people(spark, data_dir, keys, files, work_dir).read()


def clustering_lookup_costs(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = PEOPLE_LOOKUP_KEYS,
    files: int = 128,
    work_dir: str | None = None,
) -> DataFrame:
    """Cluster people by several keys, and measure how many files a lookup on each key scans.

    Each additional key makes lookups on the others more expensive; this quantifies the trade-off.
    """
    return _build_tiled_people(spark, data_dir, keys, files, work_dir).lookup_costs()


def covering_index_lookup(
    spark: SparkSession,
    data_dir: str,
    values: Sequence[Any] = ("Quillane",),
    key: Sequence[str] = ("lname",),
    include: Sequence[str] = ("fname", "people_id"),
    columns: Sequence[str] | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Build a secondary index on people and use it to look up rows with the given key values.

    The base table is read only if the index does not cover `columns`.
    """
    people = read_export(spark, data_dir, PEOPLE)
    index = SecondaryIndex(
        spark, f"{resolve_work_folder(spark, work_dir)}/people_by_{'_'.join(key)}"
    )
    index.build(people, key, include)
    return index.fetch(people, *values, columns=columns)


# Backup and recovery


def _people_recovery(spark: SparkSession, folder: str) -> TableRecovery:
    return TableRecovery(
        BackupStore(spark, f"{folder}/backups"), PEOPLE.name, PEOPLE_KEY
    )


def verified_full_backup(
    spark: SparkSession,
    data_dir: str,
    copy_only: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Take a full backup of people and its log, and verify it by reading it back in full."""
    store = BackupStore(spark, f"{resolve_work_folder(spark, work_dir)}/backups")
    tables = {
        table.name: read_export(spark, data_dir, table)
        for table in (PEOPLE, PEOPLE_LOG)
    }
    store.full_backup(tables, copy_only)
    return store.verification_report(store.latest())


@leaves_no_stages
def differential_backup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Take a differential backup of people with the log applied, and return the differences.

    The full backup is taken on the first run. The job fails unless the full and differential
    backups together reproduce the current table.
    """
    people, log = read_exports(spark, data_dir, PEOPLE, PEOPLE_LOG)
    recovery = _people_recovery(spark, resolve_work_folder(spark, work_dir))
    if not recovery.store.sets():
        recovery.full_backup(people)
    differential = recovery.differential_backup(log)
    recovery.check_differential(
        differential, changes.replay_log(people, log, PEOPLE_KEY)
    )
    return recovery.differences(differential)


@with_moments
def log_backup(
    spark: SparkSession,
    data_dir: str,
    until: TimeSpec = HALF_DAY_AGO,
    work_dir: str | None = None,
) -> DataFrame:
    """Take the half-hourly log backups that are due, retain the remaining log, and summarize both.

    Returns one row per backup time, plus a row with a null time for changes that are not backed up
    yet because they had not committed by then.
    """
    log = read_export(spark, data_dir, PEOPLE_LOG)
    folder = resolve_work_folder(spark, work_dir)
    recovery = _people_recovery(spark, folder)
    retained = Table(spark, f"{folder}/retained_log")
    backup = recovery.log_backup(log, until)
    retained.replace(
        recovery.retained_log(log), backed_up_until=backup.until.isoformat()
    )
    return log_backup_summary(recovery.backed_up_log(), retained.read())


@with_moments
def point_in_time_restore(
    spark: SparkSession,
    data_dir: str,
    stop_at: TimeSpec = NOW - WEEK / 2,
    differential_at: TimeSpec = WEEK_AGO,
    log_until: TimeSpec = NOW,
    work_dir: str | None = None,
) -> DataFrame:
    """Take full, differential and log backups of people, then restore to a point in time.

    The result contains exactly the transactions committed by `stop_at`, so it can be used to
    recover from a mistake made just after that time.
    """
    people, log = read_exports(spark, data_dir, PEOPLE, PEOPLE_LOG)
    folder = resolve_work_folder(spark, work_dir)
    recovery = _people_recovery(spark, folder)
    target = Table(spark, f"{folder}/people_restored")
    recovery.full_backup(people)
    recovery.differential_backup(log, differential_at)
    chain_start = differential_at if differential_at <= stop_at else None
    recovery.log_backup(log, log_until, since=chain_start)
    return target.read(recovery.restore(stop_at, target))


@with_moments
@leaves_no_stages
def backup_schedule(
    spark: SparkSession,
    data_dir: str,
    start: TimeSpec = WEEK_AGO - WEEK,
    end: TimeSpec = NOW,
    daily_at: str = "20:00",
    full_on: Sequence[str] = ("sunday",),
    differential_on: Sequence[str] = WEEKDAYS,
    log_every_minutes: int = 30,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the people backup schedule over a period, verify it with a restore, and report sizes.

    An integrity check precedes each full backup. A rerun takes only the backups that are still due.
    """
    people, log = read_exports(spark, data_dir, PEOPLE, PEOPLE_LOG)
    folder = f"{resolve_work_folder(spark, work_dir)}/schedule"
    timetable = Timetable(
        time.fromisoformat(daily_at),
        full_on,
        differential_on,
        timedelta(minutes=log_every_minutes),
    )
    plan = BackupSchedule(PEOPLE.name, people, log, PEOPLE_KEY, PEOPLE_RULES, folder)
    return plan.run(start, end, timetable)


@leaves_no_stages
def snapshot_revert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Snapshot people, apply the log to the live table, revert it, and return the reverted changes."""
    people, log = read_exports(spark, data_dir, PEOPLE, PEOPLE_LOG)
    folder = resolve_work_folder(spark, work_dir)
    snapshot = Table(spark, f"{folder}/people_snapshot")
    live_table = Table(spark, f"{folder}/people_live")
    if not snapshot.exists():
        snapshots.take_snapshot(people, snapshot)
    live_table.replace(changes.replay_log(snapshot.read(), log, PEOPLE_KEY))
    reverted_rows = Table(spark, f"{folder}/reverted_rows")
    return reverted_rows.read(
        reverted_rows.replace(snapshots.revert_to_snapshot(live_table, snapshot))
    )


@with_moments
def maintenance_plan(
    spark: SparkSession,
    data_dir: str,
    run_at: TimeSpec = NOW,
    history_cutoff: TimeSpec = HISTORY_CUTOFF,
    work_dir: str | None = None,
) -> DataFrame:
    """Check, rebuild, analyze and back up people, then purge expired backup history.

    Rerunning for the same day resumes an interrupted run; a different day starts a new run.
    """
    people, backup_sets = read_exports(spark, data_dir, PEOPLE, BACKUP_SETS)
    folder = resolve_work_folder(spark, work_dir)
    plan = MaintenancePlan(
        PEOPLE.name, people, "people_id", backup_sets, history_cutoff, folder
    )
    return plan.run(run_at.date().isoformat())


# Replication


def snapshot_replication(
    spark: SparkSession,
    data_dir: str,
    subscribers: Sequence[str] = SUBSCRIBERS,
    work_dir: str | None = None,
) -> DataFrame:
    """Replicate snapshots of people and a phone book to each subscriber, and return replica metrics."""
    people = read_export(spark, data_dir, PEOPLE)
    folder = resolve_work_folder(spark, work_dir)
    phone_book = people.filter(isnotnull("phone")).select(
        "people_id", "lname", "fname", "phone"
    )
    articles = {"people": people, "phone_book": phone_book}
    sites = [
        replication.Subscriber(spark, name, f"{folder}/subscribers/{name}")
        for name in subscribers
    ]
    publication = replication.Publication(spark, f"{folder}/publication")
    publication.publish(articles)
    publication.synchronize(*sites)
    return replication.measure_replicas(sites, list(articles), "people_id")


@leaves_no_stages
def merge_replication(
    spark: SparkSession,
    data_dir: str,
    sites: Sequence[str] = SITES,
    work_dir: str | None = None,
) -> DataFrame:
    """Merge all sites' changes into each site's people table, and return the merge decision per ID.

    Conflicts are resolved by last-write-wins. Superseded changes whose outcome differs from the
    winning change are written to a conflict table.
    """
    people, log = read_exports(spark, data_dir, PEOPLE, PEOPLE_LOG)
    folder = resolve_work_folder(spark, work_dir)
    site_tables = [Table(spark, f"{folder}/merged/{site}") for site in sites]
    conflicts = Table(spark, f"{folder}/merge_conflicts")
    decisions = Table(spark, f"{folder}/merge_decisions")
    decisions.replace(
        replication.merge_sites(people, log, PEOPLE_KEY, site_tables, conflicts)
    )
    return decisions.read()


def merge_sessions(
    spark: SparkSession,
    data_dir: str,
    held_days_ago: Sequence[float] = (10, 6, 2),
    sites: Sequence[str] = SITES,
    work_dir: str | None = None,
) -> DataFrame:
    """Run a merge session at each cutoff plus a final one, and return decisions per session and ID.

    A session merges only changes committed since the previous one, so conflicts occur only within
    a session. Losing changes are written to a conflict table, and completed sessions are skipped.
    """
    people, log = read_exports(spark, data_dir, PEOPLE, PEOPLE_LOG)
    folder = f"{resolve_work_folder(spark, work_dir)}/merge_sessions"
    sessions = MergeSessions(people, log, PEOPLE_KEY, sites, folder)
    session_cutoffs = dict(
        enumerate([*_cutoff_times(spark, held_days_ago), datetime.max], 1)
    )
    for session_id, cutoff in session_cutoffs.items():
        sessions.run(session_id, cutoff)
    sessions.verify()
    return reduce(DataFrame.unionByName, map(sessions.decisions, session_cutoffs))
