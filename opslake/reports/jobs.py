"""Job entry points that run the reports against a directory of exports.

Each job takes a SparkSession and the data directory; all other parameters are optional. Jobs that
persist output write to `work_dir`, which defaults to a new directory in shared cluster storage.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from opslake.defaults import (
    HALF_DAY_AGO,
    NOW,
    PEOPLE_KEY,
    PEOPLE_RULES,
    WEEK,
    WEEK_AGO,
    TimeSpec,
    with_moments,
)
from opslake.errors import NotFoundError, VerificationError
from opslake.functions.times import MICROS_PER_SECOND, timestamp_literal
from opslake.operators import constraints, statistics
from opslake.reports import (
    alerts,
    backup_duration,
    backup_history,
    blocking,
    bottlenecks,
    counters,
    event_catalog,
    events,
    fleet,
    indexes,
    lock_waits,
    logins,
    logs,
    permissions,
    policies,
    privileges,
    replicas,
    sessions,
    space,
    traces,
    tuning,
    workload,
)
from opslake.reports.people_search import register_people_search
from opslake.sources.exports import (
    read_export,
    read_exports,
    read_files,
    read_optional_export,
)
from opslake.sources.schemas import (
    BACKUP_SETS,
    COUNTERS,
    DATABASES,
    ERROR_LOG,
    EVENTS,
    OBJECTS,
    PEOPLE,
    PEOPLE_LOG,
    PLAN_CACHE,
    PROCEDURES,
    SERVERS,
    SESSIONS,
    STATISTICS,
    TRACE,
)
from opslake.sources.tables import Table
from opslake.sources.workspace import leaves_no_stages, resolve_work_folder

logger = logging.getLogger(__name__)


# Traces


def autogrowth_report(
    spark: SparkSession,
    data_dir: str,
    databases: Sequence[str] | None = ("auto", "auto2"),
) -> DataFrame:
    """List file autogrow and autoshrink events with their time, size change and duration.

    File growth blocks database activity, so frequent or slow growth indicates a poor size or growth
    setting. Returns one row per resize; `databases=None` includes all databases.
    """
    return traces.autogrowth_report(read_export(spark, data_dir, TRACE), databases)


def growth_time_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each server's file resize times, newest first, and band them for display.

    Resizes with the same timestamp share a rank, which identifies files that grew together. Each
    row also includes the first file of its trace, from which the full trace can be loaded.
    """
    return traces.growth_time_bands(read_export(spark, data_dir, TRACE))


def slow_query_report(
    spark: SparkSession,
    data_dir: str,
    phrase: str = "select",
    min_duration_us: int = MICROS_PER_SECOND,
    replace: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Write slow trace rows to a table and return those whose statement contains `phrase`.

    The table is much smaller than the trace, so follow-up queries are cheap. If it already exists,
    the job fails without overwriting it unless `replace` is set.
    """
    slow_trace_table = Table(
        spark, f"{resolve_work_folder(spark, work_dir)}/slow_trace"
    )
    slow_trace_table.create(
        traces.slow_rows(read_export(spark, data_dir, TRACE), min_duration_us), replace
    )
    return traces.slow_query_report(slow_trace_table.read(), phrase)


def login_audit_report(
    spark: SparkSession, data_dir: str, login: str = "tom", verb: str = "delete"
) -> DataFrame:
    """List traced statements in which `login` used the given SQL verb.

    Useful for auditing who deleted rows, from which application and in which session.
    """
    return traces.login_audit_report(read_export(spark, data_dir, TRACE), login, verb)


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statement duration percentiles per server and application.

    The median, p95 and p99 are approximate; the count and maximum duration are exact. Use them to
    choose capture thresholds.
    """
    return traces.duration_percentiles(read_export(spark, data_dir, TRACE))


def workload_summary(
    spark: SparkSession, data_dir: str, top: int | None = None
) -> DataFrame:
    """Rank each server's statement patterns by total duration.

    Tuning the top few patterns has more impact than tuning individual slow statements.
    """
    return traces.workload_summary(
        read_export(spark, data_dir, TRACE, spread=True), top
    )


def workload_column_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tables and predicate columns used by the traced workload, with time spent.

    Resolves batches, joins, subqueries, CTEs and procedure calls to any depth. Time not attributed
    to a table shows how much of the workload is not covered by index recommendations.
    """
    trace = read_export(spark, data_dir, TRACE, spread=True)
    procedures = read_export(spark, data_dir, PROCEDURES, spread=True)
    return workload.column_usage(
        trace, procedures, read_export(spark, data_dir, OBJECTS)
    )


def bottleneck_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the applications and logins that ran statements during resource bottlenecks.

    Correlates performance counters with trace activity. `share` is each client's share of total
    statement time during the bottleneck, which shows which client to investigate first.
    """
    return bottlenecks.bottleneck_workload(
        *read_exports(spark, data_dir, COUNTERS, TRACE)
    )


def layout_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each server's trace files deviate from chronological order.

    For a table's physical files, see `opslake.operators.layout.measure_table_fragmentation`.
    """
    return traces.trace_file_disorder(read_export(spark, data_dir, TRACE))


# Events


@leaves_no_stages
def event_shred(
    spark: SparkSession,
    data_dir: str,
    pattern: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Flatten XML events into a table with one row per field, and quarantine malformed events.

    `pattern` is a glob that selects event files in the data directory instead of the full export.
    If it ends in `.xml`, the files must contain one document per line.
    """
    parsed_events = events.parse_events(
        read_files(spark, f"{data_dir}/{pattern}", EVENTS)
        if pattern
        else read_export(spark, data_dir, EVENTS, spread=True)
    )
    output_dir = resolve_work_folder(spark, work_dir)
    Table(spark, f"{output_dir}/unreadable_events").replace(
        events.unreadable_events(parsed_events)
    )
    fields_table = Table(spark, f"{output_dir}/event_fields")
    fields_table.replace(
        events.shred_events(parsed_events, read_export(spark, data_dir, SERVERS))
    )
    return fields_table.read()


@leaves_no_stages
def event_wide_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    columns_per_table: int = events.WIDE_COLUMNS,
) -> DataFrame:
    """Pivot events to one column per field, write them in time order and return their values.

    Use the `wide_events` table for ad hoc queries; fields beyond `columns_per_table` overflow into
    `wide_events_2` and so on. Because the pivoted columns depend on the data, the job returns its
    rows with a fixed schema.
    """
    raw_events = read_export(spark, data_dir, EVENTS, spread=True)
    output_dir = resolve_work_folder(spark, work_dir)
    cells_table = Table(spark, f"{output_dir}/event_cells")
    cells_table.replace(
        events.events_with_field_map(raw_events, read_export(spark, data_dir, SERVERS))
    )
    field_column_count = 0
    for table_index, (pivoted_events, columns) in enumerate(
        events.wide_events(cells_table.read(), columns_per_table)
    ):
        table_name = f"wide_events_{table_index + 1}" if table_index else "wide_events"
        Table(spark, f"{output_dir}/{table_name}").replace(
            pivoted_events, field_columns=columns
        )
        field_column_count += len(columns)
    return events.summarize_pivoted_events(cells_table.read(), field_column_count)


def captured_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields found in captured events, by event name."""
    return events.captured_field_names(
        read_export(spark, data_dir, EVENTS, spread=True)
    )


def ring_buffer_summary(
    spark: SparkSession, data_dir: str, session_name: str = "LongRunningQuery"
) -> DataFrame:
    """Summarize a running event session's ring buffer on each server.

    Returns one row per counter in the buffer header, such as events processed or dropped. Dropped
    events mean the buffer is too small for the event volume.
    """
    return events.ring_buffer_summary(
        read_export(spark, data_dir, SERVERS), session_name
    )


def system_view_catalog(
    spark: SparkSession, data_dir: str, pattern: str = "dm_%"
) -> DataFrame:
    """List the dynamic management views and functions on each server.

    `pattern` is a case-insensitive LIKE pattern, so an underscore matches any single character.
    """
    return event_catalog.system_view_catalog(
        read_export(spark, data_dir, OBJECTS), pattern
    )


def package_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each event package to the loaded module that provides it."""
    return event_catalog.package_modules(read_export(spark, data_dir, SERVERS))


def package_objects(
    spark: SparkSession,
    data_dir: str,
    object_type: str | None = None,
    public_only: bool = False,
) -> DataFrame:
    """List the objects each event package provides for defining an event session.

    Returns one row per event, action, target, predicate source or type. Private objects are
    internal to the server.
    """
    servers = read_export(spark, data_dir, SERVERS)
    return event_catalog.package_objects(servers, object_type, public_only)


def event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each event's fields, which can be used in event session filters."""
    return event_catalog.event_fields(read_export(spark, data_dir, SERVERS))


def event_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the channel and keyword of each event.

    The channel identifies the intended audience and the keyword identifies the feature that raises
    the event, which helps narrow down the events to capture.
    """
    return event_catalog.event_channels(read_export(spark, data_dir, SERVERS))


def session_definition(
    spark: SparkSession, data_dir: str, session_name: str = "database size"
) -> DataFrame:
    """List the events, actions and targets of the named event session on each server.

    Useful for detecting configuration drift between servers.
    """
    return event_catalog.session_definition(
        read_export(spark, data_dir, SERVERS), session_name
    )


def trace_event_mapping(
    spark: SparkSession, data_dir: str, column_phrase: str = "completed"
) -> DataFrame:
    """Map legacy trace events and their columns to event session equivalents.

    Helps migrate existing traces. Only columns whose name contains `column_phrase` are included.
    """
    return event_catalog.trace_event_mapping(
        read_export(spark, data_dir, SERVERS), column_phrase
    )


# Sessions and blocking


def connection_counts(
    spark: SparkSession, data_dir: str, at_least: int = 1
) -> DataFrame:
    """Count each server's connections by client address, program and host.

    An unusually high count in a snapshot usually indicates a connection leak.
    """
    return sessions.connection_counts(read_export(spark, data_dir, SESSIONS), at_least)


def client_last_statement(
    spark: SparkSession, data_dir: str, program: str = "Management Studio"
) -> DataFrame:
    """List users connected through the admin client and their most recent statements.

    Ad hoc statements bypass application safeguards, so they are worth reviewing.
    """
    inputs = read_exports(spark, data_dir, SESSIONS, PLAN_CACHE)
    return sessions.client_last_statement(*inputs, program)


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the process list for each snapshot.

    Each row is one session with its state, wait and blocker, the number of sessions it blocks, and
    its granted and pending locks.
    """
    return sessions.session_activity(
        *read_exports(spark, data_dir, SESSIONS, DATABASES)
    )


def wait_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each server's wait time by wait type.

    The wait type with the largest share identifies the server's bottleneck.
    """
    return sessions.wait_summary(read_export(spark, data_dir, SESSIONS))


def operation_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report progress and estimated completion of running backups, restores and compactions.

    Times are relative to the snapshot in which the operation was observed.
    """
    return sessions.operation_progress(read_export(spark, data_dir, SESSIONS))


def expensive_queries(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return each server's most expensive cached queries by five metrics.

    Queries are ranked separately by execution count, CPU time, reads, writes and mean duration.
    """
    return sessions.expensive_queries(read_export(spark, data_dir, PLAN_CACHE), top)


def blocking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List blocked sessions with their blocker, the contended object and both statements.

    A wait is included only if its object and both statements can still be resolved. For all waits,
    see `head_blockers`.
    """
    inputs = read_exports(spark, data_dir, SESSIONS, DATABASES, OBJECTS, PLAN_CACHE)
    return blocking.blocking_report(*inputs)


def lock_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report locked objects, their lock modes and how often sessions wait on them.

    Contention across many snapshots indicates a persistent rather than a transient problem.
    """
    return blocking.lock_hotspots(*read_exports(spark, data_dir, SESSIONS, OBJECTS))


def head_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the head blocker of each blocked session.

    Killing a session in the middle of a blocking chain has little effect, so investigate the head.
    Sessions whose chain never terminates are marked as deadlocked.
    """
    return blocking.head_blockers(read_export(spark, data_dir, SESSIONS))


def deadlock_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles of sessions that block each other.

    No session in a cycle can proceed until one is killed. Returns one row per cycle, with the
    number of additional sessions blocked behind it.
    """
    return blocking.deadlock_cycles(read_export(spark, data_dir, SESSIONS))


def lock_wait_deadlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each session waiting on a lock as blocked, deadlocked or behind a deadlock.

    The server reports only one blocker per session, but a shared lock can have many holders.
    Analyzing the locks directly also detects deadlocks that involve the other holders.
    """
    return lock_waits.lock_wait_deadlocks(read_export(spark, data_dir, SESSIONS))


# Performance counters


def counter_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counter samples that breach their recommended thresholds.

    The thresholds cover CPU usage, memory pressure and locking, as well as compilations and page
    splits relative to the batch rate. They are defined in `opslake.reports.counters`.
    """
    return counters.counter_breaches(read_export(spark, data_dir, COUNTERS))


def sustained_counter_runs(
    spark: SparkSession, data_dir: str, min_samples: int = 3
) -> DataFrame:
    """Find periods of sustained CPU overload on each server.

    A single spike is normal; consecutive high samples indicate insufficient CPU capacity.
    """
    samples = read_export(spark, data_dir, COUNTERS)
    return counters.sustained_counter_runs(samples, min_samples=min_samples)


def disk_latency_report(
    spark: SparkSession,
    data_dir: str,
    mean_limit_ms: float = 15,
    peak_limit_ms: float = 30,
) -> DataFrame:
    """Check each disk's daily mean and peak latency against the given limits.

    Reads and writes are evaluated separately because they often degrade for different reasons.
    """
    samples = read_export(spark, data_dir, COUNTERS)
    return counters.disk_latency_report(samples, mean_limit_ms, peak_limit_ms)


@with_moments
def counter_baseline(
    spark: SparkSession,
    data_dir: str,
    start: TimeSpec = WEEK_AGO - WEEK,
    end: TimeSpec = WEEK_AGO,
    refresh: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Persist a baseline for each counter over a period and compare later samples against it.

    Subsequent runs for the same period reuse the stored baseline unless `refresh` is set.
    """
    samples = read_export(spark, data_dir, COUNTERS)
    period = f"{start} to {end}"
    baseline_table = Table(
        spark, f"{resolve_work_folder(spark, work_dir)}/counter_baseline"
    )
    if refresh or baseline_table.notes().get("period") != period:
        baseline_table.replace(
            counters.measure_baseline(samples, start, end), period=period
        )
    return counters.compare_with_baseline(samples, baseline_table.read(), since=end)


@with_moments
def counter_trend(
    spark: SparkSession, data_dir: str, forecast_at: TimeSpec = NOW + WEEK
) -> DataFrame:
    """Forecast each server's key performance counters.

    Fits a linear trend to CPU usage, batch rate and page life expectancy for capacity planning.
    """
    return counters.counter_trend(read_export(spark, data_dir, COUNTERS), forecast_at)


def file_io_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute read and write rates and latencies for each database file.

    Servers report only cumulative totals since startup. Returns one row per interval between
    consecutive samples, excluding intervals that span a restart.
    """
    return counters.file_io_rates(read_export(spark, data_dir, COUNTERS))


@with_moments
def mirror_history(
    spark: SparkSession,
    data_dir: str,
    start: TimeSpec = NOW - timedelta(hours=2),
    end: TimeSpec = NOW,
    database: str | None = None,
) -> DataFrame:
    """Report each mirror's unsent and unrestored log backlog over a period.

    Unsent log would be lost in a failure; unrestored log would delay a failover.
    """
    return counters.mirror_history(
        read_export(spark, data_dir, COUNTERS), start, end, database
    )


# Logs and mail


def error_log_search(
    spark: SparkSession,
    data_dir: str,
    archive: int = logs.CURRENT_ARCHIVE,
    kind: int = logs.SERVER_LOG,
    first_phrase: str | None = "starting",
    second_phrase: str | None = "MSDB",
) -> DataFrame:
    """Search one log across all servers for lines that contain both phrases.

    Archive 0 is the current log. Kind 1 is the server log and kind 2 is the job agent log. A phrase
    of `None` matches every line.
    """
    log_lines = read_export(spark, data_dir, ERROR_LOG)
    return logs.error_log_search(log_lines, archive, kind, first_phrase, second_phrase)


def job_error_report(
    spark: SparkSession,
    data_dir: str,
    phrase: str = "Operating system error",
    category: int = logs.LOG_SHIPPING_CATEGORY,
) -> DataFrame:
    """List errors reported by log shipping jobs.

    Operating system errors, such as an unreachable network share, are the usual cause of standby
    lag.
    """
    inputs = read_exports(spark, data_dir, ERROR_LOG, SERVERS)
    return logs.job_error_report(*inputs, phrase, category)


def message_search(
    spark: SparkSession, data_dir: str, phrase: str = "shipping"
) -> DataFrame:
    """Search each server's message catalog for `phrase`.

    Returns the message IDs and severities needed to configure alerts.
    """
    return logs.message_search(read_export(spark, data_dir, SERVERS), phrase)


def alert_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-severity errors that would not notify any operator.

    Every severity from 17 to 25 should have an enabled alert with an enabled recipient.
    """
    return alerts.alert_coverage(*read_exports(spark, data_dir, SERVERS, ERROR_LOG))


def mail_status_report(
    spark: SparkSession, data_dir: str, listing: str | None = None
) -> DataFrame:
    """Report the delivery status of email notifications.

    Helps detect alerts that were never delivered. `listing` is sent, unsent, failed or other.
    """
    return logs.mail_status_report(read_export(spark, data_dir, SERVERS), listing)


# Indexes and space


def index_usage(
    spark: SparkSession,
    data_dir: str,
    heaps: bool = False,
    views: bool = False,
    system_databases: bool = False,
) -> DataFrame:
    """Compare read and write activity for each index.

    An index with many writes and few reads costs more to maintain than it saves. Heaps, views and
    system databases are excluded by default.
    """
    inputs = read_exports(spark, data_dir, OBJECTS, DATABASES)
    return indexes.index_usage(*inputs, heaps, views, system_databases)


def unused_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indexes with no recorded usage.

    Unused indexes waste storage and backup time. Usage statistics reset when the server restarts,
    so verify before dropping one.
    """
    return indexes.unused_indexes(read_export(spark, data_dir, OBJECTS))


def redundant_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indexes made redundant by another index on the same table."""
    objects = read_export(spark, data_dir, OBJECTS)
    return indexes.redundant_indexes(
        objects, read_optional_export(spark, data_dir, STATISTICS)
    )


def fragmentation_advice(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Recommend whether to rebuild, reorganize or skip each index partition.

    Recommends a rebuild above 30% fragmentation and the cheaper reorganization above 5%.
    """
    return indexes.fragmentation_advice(read_export(spark, data_dir, OBJECTS), table)


def index_key_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key and included columns of every index."""
    return indexes.index_key_listing(read_export(spark, data_dir, OBJECTS))


def missing_index_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traced query predicates with no supporting index, most expensive first.

    Each row proposes an index with the filter columns as its key and the other selected columns as
    included columns. For a small, complementary set of indexes, see `tuning_advisor`.
    """
    return indexes.missing_index_advice(*read_exports(spark, data_dir, TRACE, OBJECTS))


def tuning_advisor(
    spark: SparkSession,
    data_dir: str,
    per_table: int | None = None,
    min_gain_percent: float = 0,
) -> DataFrame:
    """Recommend the set of new indexes that most reduces traced workload time, with the savings.

    Parses the statement text and evaluates each candidate against existing indexes and its write
    overhead. Procedure bodies and distinct counts are used if they were exported. Gains are
    estimated by the cost model in `opslake.reports.tuning`. A row without a table reports the
    portion of a database's workload time that could not be analyzed.
    """
    trace = read_export(spark, data_dir, TRACE, spread=True)
    objects = read_export(spark, data_dir, OBJECTS)
    procedures = read_optional_export(spark, data_dir, PROCEDURES, spread=True)
    distinct_counts = read_optional_export(spark, data_dir, STATISTICS)
    return tuning.recommend_indexes(
        trace, objects, procedures, distinct_counts, per_table, min_gain_percent
    )


def empty_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables with no rows.

    These are either obsolete or the targets of a failed load. Tables of unknown size are excluded.
    """
    return space.empty_tables(read_export(spark, data_dir, OBJECTS))


def database_space_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and growth settings of each database and its transaction log.

    A nearly full log will soon have to grow, and will halt the database if it cannot.
    """
    return space.database_space_report(read_export(spark, data_dir, DATABASES))


def growth_setting_review(
    spark: SparkSession, data_dir: str, smallest_step_mb: int = 64
) -> DataFrame:
    """Report each file's autogrowth cost and recommend better settings."""
    inputs = read_exports(spark, data_dir, DATABASES, TRACE)
    return space.growth_setting_review(*inputs, smallest_step_mb)


def log_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's virtual log files (VLFs) and how many were created by growth.

    Frequent small growths create many VLFs, which slow down recovery and log backups.
    """
    return space.log_segment_report(*read_exports(spark, data_dir, DATABASES, TRACE))


def log_record_counts(
    spark: SparkSession,
    data_dir: str,
    start_lsn: int | None = None,
    end_lsn: int | None = None,
) -> DataFrame:
    """Count change log records by site, operation and transaction outcome.

    Shows the sources of log volume and how much is wasted on transactions that never commit.
    """
    return space.log_record_counts(
        read_export(spark, data_dir, PEOPLE_LOG), start_lsn, end_lsn
    )


@with_moments
def open_transactions(
    spark: SparkSession, data_dir: str, now: TimeSpec = NOW
) -> DataFrame:
    """List open transactions that prevent change log truncation."""
    return space.open_transactions(read_export(spark, data_dir, PEOPLE_LOG), now)


# Access and policies


def permission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every permission in every database, with its grantee and the role it comes from.

    Intended for access audits; includes users with no permissions. Expands only one level of roles
    and does not resolve grants against denies. Use `effective_permissions` for full resolution.
    """
    inputs = read_exports(spark, data_dir, DATABASES, OBJECTS, SERVERS)
    return permissions.permission_report(*inputs)


def effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each user's effective permissions from grants, denies, revokes and nested roles.

    Returns one row per object, user and permission, with counts of granting and denying principals.
    """
    return permissions.effective_permissions(
        *read_exports(spark, data_dir, OBJECTS, DATABASES)
    )


def least_privilege_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unused table read and write permissions, and table access with no matching permission.

    Unused permissions are candidates for revocation. Unmatched access indicates another access
    path, such as a server role, that a review of grants alone would miss.
    """
    inputs = read_exports(spark, data_dir, TRACE, SERVERS, DATABASES, OBJECTS)
    return privileges.least_privilege_review(*inputs)


def role_membership(
    spark: SparkSession, data_dir: str, role: str | None = None
) -> DataFrame:
    """List the direct and transitive members of each role.

    Nested roles obscure who has a role's permissions; `depth` is the membership's nesting level.
    """
    return permissions.role_membership(read_export(spark, data_dir, DATABASES), role)


def login_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each server's logins and the number of databases they can access.

    A login with no database access is a candidate for removal.
    """
    return logins.login_inventory(*read_exports(spark, data_dir, SERVERS, DATABASES))


def login_scripts(
    spark: SparkSession,
    data_dir: str,
    login: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Write SQL scripts that recreate logins on another server.

    The scripts preserve the SID and password hash so that migrated databases keep their user
    mappings. The files contain password hashes, so restrict access to `work_dir`.
    """
    scripts = logins.login_scripts(read_export(spark, data_dir, SERVERS), login)
    if scripts.isEmpty():
        if login is not None:
            raise NotFoundError(f"no server has a login named {login}")
        logger.warning("No logins were found in %s", data_dir)
    script_lines = scripts.dropna().select(
        format_string("-- %s\n%s;", "server_name", "script")
    )
    script_lines.write.text(
        f"{resolve_work_folder(spark, work_dir)}/login_scripts/{uuid4().hex}"
    )
    return scripts


def orphaned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find database users with no matching login.

    Users are orphaned when a database moves to a server whose logins have different SIDs. Use
    `remap_orphans` to repair them.
    """
    return logins.orphaned_users(*read_exports(spark, data_dir, DATABASES, SERVERS))


def remap_orphans(
    spark: SparkSession,
    data_dir: str,
    logins_by_user: Mapping[str, str] | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Remap orphaned users to logins, persist the principals and report each outcome.

    An orphaned user gets the SID of the login with the same name, or of the login specified in
    `logins_by_user`, provided exactly one login matches.
    """
    databases, servers = read_exports(spark, data_dir, DATABASES, SERVERS)
    principals_table = Table(
        spark, f"{resolve_work_folder(spark, work_dir)}/principals"
    )
    principals_table.replace(
        logins.remap_orphaned_principals(databases, servers, logins_by_user)
    )
    updated_principals = principals_table.read()
    if not logins.find_orphans(
        updated_principals.filter(col("outcome") == "remapped"), servers
    ).isEmpty():
        raise VerificationError(
            f"remapped users in {principals_table.path} still have no login"
        )
    return logins.remap_report(updated_principals)


def failover_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who would be orphaned by a failover to a standby, with the recommended fix.

    Log shipping replicates users but not logins. The fix is to remap the user to a login with the
    same name on the standby server, or to transfer the login from the primary server.
    """
    return logins.failover_orphans(*read_exports(spark, data_dir, DATABASES, SERVERS))


def autoshrink_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find databases that violate the policy against autoshrink.

    Shrinking fragments indexes, and the files soon have to grow again.
    """
    return policies.autoshrink_violations(
        *read_exports(spark, data_dir, DATABASES, SERVERS)
    )


def naming_violations(
    spark: SparkSession, data_dir: str, object_type: str = "P", prefix: str = "usp_"
) -> DataFrame:
    """Find stored procedures, or other objects, that violate the naming convention."""
    return policies.naming_violations(
        read_export(spark, data_dir, OBJECTS), object_type, prefix
    )


# Backup history and replicas


def latest_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location of each database's latest backup, including databases with none.

    The device and position are needed to verify or restore the backup.
    """
    return backup_history.latest_backup(
        *read_exports(spark, data_dir, DATABASES, BACKUP_SETS)
    )


def backup_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contents of each backup medium.

    Returns one row per backup set with its files and size, plus the totals for its medium.
    """
    return backup_history.backup_contents(read_export(spark, data_dir, BACKUP_SETS))


@with_moments
def restore_chain(
    spark: SparkSession, data_dir: str, as_of: TimeSpec = HALF_DAY_AGO
) -> DataFrame:
    """List the backups needed for a point-in-time restore of each database, in restore order.

    Copy-only and incomplete backups are excluded. A database without a full backup has no chain.
    """
    return backup_history.restore_chain(
        read_export(spark, data_dir, BACKUP_SETS), as_of
    )


@with_moments
def restore_scripts(
    spark: SparkSession, data_dir: str, as_of: TimeSpec = HALF_DAY_AGO
) -> DataFrame:
    """Generate the SQL statements for a point-in-time restore of each database."""
    backup_sets, databases = read_exports(spark, data_dir, BACKUP_SETS, DATABASES)
    return backup_history.restore_scripts(backup_sets, databases, as_of)


@with_moments
def recovery_model_report(
    spark: SparkSession,
    data_dir: str,
    log_backups_since: TimeSpec = NOW - timedelta(days=1),
    user_only: bool = True,
) -> DataFrame:
    """Report each database's recovery model and whether it has the log backups that model needs."""
    inputs = read_exports(spark, data_dir, DATABASES, BACKUP_SETS)
    return backup_history.recovery_model_report(*inputs, log_backups_since, user_only)


def replica_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each database's unmet prerequisites for adding a replica.

    Log shipping, mirroring and replication all require full recovery and an initial full backup.
    """
    return backup_history.replica_readiness(
        *read_exports(spark, data_dir, DATABASES, BACKUP_SETS)
    )


@with_moments
def data_loss_exposure(
    spark: SparkSession, data_dir: str, now: TimeSpec = NOW
) -> DataFrame:
    """Report each database's current and worst historical data loss window.

    The window is the time between restorable backups, starting from the first full backup.
    """
    inputs = read_exports(spark, data_dir, DATABASES, BACKUP_SETS)
    return backup_history.data_loss_exposure(*inputs, now)


@leaves_no_stages
@with_moments
def backup_duration_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: TimeSpec = WEEK_AGO,
    work_dir: str | None = None,
) -> DataFrame:
    """Train a duration model on backups before `cutoff`, persist it and score the later backups.

    The features are backup size, type and server. Predictions are returned alongside actual
    durations and help plan backup windows.
    """
    backup_sets = backup_duration.filter_timed_sets(
        read_export(spark, data_dir, BACKUP_SETS)
    )
    is_training = col("started_at") < timestamp_literal(cutoff)
    model_table = Table(
        spark, f"{resolve_work_folder(spark, work_dir)}/backup_duration_model"
    )
    model_table.replace(
        backup_duration.fit(backup_sets.filter(is_training)), trained_before=str(cutoff)
    )
    return backup_duration.predict(
        backup_sets.filter(~is_training).drop("started_at"), model_table.read()
    )


@with_moments
def shipping_status(
    spark: SparkSession, data_dir: str, now: TimeSpec = NOW
) -> DataFrame:
    """Report how far each log shipping standby lags behind its primary.

    Standbys are matched across all servers. A primary with no standby is returned with nulls.
    """
    return replicas.shipping_status(read_export(spark, data_dir, DATABASES), now)


def mirror_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the state and mode of every mirrored database.

    Failover without data loss requires a mirror that is both synchronous and synchronized.
    """
    return replicas.mirror_status(read_export(spark, data_dir, DATABASES))


def mirror_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the applicable mirroring commands for each database.

    Covers switching modes, pausing, resuming and failing over. The commands are not executed.
    """
    return replicas.mirror_commands(read_export(spark, data_dir, DATABASES))


def mirror_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each server's mirroring endpoints and connections.

    Check this first when a mirror is disconnected or its traffic has stopped.
    """
    return replicas.mirror_transport(read_export(spark, data_dir, SERVERS))


@with_moments
def fleet_health_summary(
    spark: SparkSession, data_dir: str, backups_since: TimeSpec = WEEK_AGO
) -> DataFrame:
    """Summarize fleet health for triage, with one row per server.

    Counts databases without a recent full backup, index partitions to rebuild, file growths and
    severe errors, and reports the worst blocking observed in any snapshot.
    """
    sources = (SERVERS, DATABASES, BACKUP_SETS, OBJECTS, TRACE, ERROR_LOG, SESSIONS)
    return fleet.fleet_health_summary(
        *read_exports(spark, data_dir, *sources), backups_since
    )


# People table


def people_search(
    spark: SparkSession,
    data_dir: str,
    last_name: str | None = "Taverin",
    first_name: str | None = "Ilvet",
    id_suffix: str | None = "10000001",
    ignore_accents: bool = True,
) -> DataFrame:
    """Register and call the `find_people` table-valued function.

    Returns rows that match any of the three filters; pass `None` to skip a filter.
    """
    register_people_search(
        read_export(spark, data_dir, PEOPLE), "find_people", ignore_accents
    )
    return spark.sql(
        "SELECT * FROM find_people(?, ?, ?)", [last_name, first_name, id_suffix]
    )


def key_violations(
    spark: SparkSession, data_dir: str, key: Sequence[str] = PEOPLE_KEY
) -> DataFrame:
    """Find null and duplicate key values that would violate a primary key constraint.

    `distinct_rows` distinguishes exact duplicates, which are safe to drop, from conflicting rows.
    """
    return constraints.find_key_violations(read_export(spark, data_dir, PEOPLE), key)


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate the table's column constraints.

    Run this before a load, which would otherwise fail on the first violation.
    """
    people = read_export(spark, data_dir, PEOPLE)
    return constraints.column_violations(people, PEOPLE_RULES, identify_by=PEOPLE_KEY)


def column_statistics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recompute and persist counts, density and value sizes for every column.

    Density is 1 / distinct count: the expected fraction of rows matched by an equality predicate.
    """
    stats_table = Table(
        spark, f"{resolve_work_folder(spark, work_dir)}/statistics/{PEOPLE.name}"
    )
    stats_table.replace(
        statistics.column_statistics(read_export(spark, data_dir, PEOPLE))
    )
    return stats_table.read()


def column_histogram(
    spark: SparkSession,
    data_dir: str,
    column: str = "fname",
    steps: int = statistics.HISTOGRAM_STEPS,
) -> DataFrame:
    """Compute an equi-depth histogram of a column's values.

    Unlike density, it reveals high-frequency values for which an index would not help.
    """
    return statistics.column_histogram(
        read_export(spark, data_dir, PEOPLE), column, steps
    )


def key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by their suitability as an index or clustering key.

    A good key has high cardinality, few nulls and an integer type. Only large tables need one.
    """
    return statistics.key_candidates(read_export(spark, data_dir, PEOPLE))


def estimated_key_density(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = (
        "people_id",
        "lname",
        "lname,fname",
        "fname",
        "state",
        "state,city",
    ),
) -> DataFrame:
    """Estimate the distinct count of each key, given as comma-separated column names.

    Estimates are much cheaper than exact counts and are usually accurate to within 2%.
    """
    people = read_export(spark, data_dir, PEOPLE)
    return statistics.estimate_key_density(people, [key.split(",") for key in keys])
