"""Streaming job entry points. Each processes the available files in a data directory and stops.

Reuse the same `work_dir` to resume from the checkpoint and process only new files. If
`pacing.until_idle` is false, a job runs until it is stopped.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opslake.defaults import PEOPLE_KEY, PUBLISHER, SITES
from opslake.functions.text import isin_ignore_case
from opslake.functions.xml import event_fields
from opslake.operators import changes
from opslake.plans.backups import BackupStore
from opslake.reports.catalog import with_local_time
from opslake.reports.events import ACTIVITY_STEP, CALL_STACK
from opslake.session import run_concurrently
from opslake.sources.exports import read_export, stream_export
from opslake.sources.schemas import (
    ERROR_LOG,
    EVENTS,
    PEOPLE,
    PEOPLE_LOG,
    SERVERS,
    SESSIONS,
)
from opslake.sources.workspace import leaves_no_stages, stage, resolve_work_folder
from opslake.streaming.activity import ActivityGroups, ActivityRates, SessionContext
from opslake.streaming.alerts import AlertOutbox, AlertThrottle
from opslake.streaming.bounded_activity import BoundedActivityGroups
from opslake.streaming.captures import Capture, EventRule, select_events
from opslake.streaming.log_shipping import LogShipping
from opslake.streaming.replicas import Article, Distributor, Replica
from opslake.streaming.ring_buffer import RingBuffers
from opslake.streaming.runner import UNTIL_IDLE, Pacing

# Fields that identify an event's SQL statement and the client that sent it.
CLIENT_FIELDS = (
    "sql_text",
    "client_app_name",
    "username",
    "client_hostname",
    "session_nt_username",
)


def _run_capture(
    events_df: DataFrame, name: str, work_dir: str | None, pacing: Pacing
) -> DataFrame:
    capture = Capture(
        events_df.sparkSession,
        resolve_work_folder(events_df.sparkSession, work_dir),
        name,
    )
    capture.start(events_df, pacing).awaitTermination()
    return capture.read()


# Captures


def long_running_capture(
    spark: SparkSession,
    data_dir: str,
    statement_us: int = 1_000,
    module_us: int = 1_000_000,
    ignored_host: str = "A",
    work_dir: str | None = None,
    pacing: Pacing = UNTIL_IDLE,
) -> DataFrame:
    """Capture long-running RPCs, statements and modules. Capture files also include call stacks."""
    fields = {
        "duration": "long",
        **dict.fromkeys((*CLIENT_FIELDS, CALL_STACK), "string"),
    }
    thresholds = {
        "rpc_completed": statement_us,
        "sql_statement_completed": statement_us,
        "module_end": module_us,
    }
    is_monitored = ~isin_ignore_case("client_hostname", ignored_host)
    rules = [
        EventRule(name, is_monitored & (col("duration") > thresholds[name]))
        for name in thresholds
    ]
    events_df = select_events(stream_export(spark, data_dir, EVENTS), fields, rules)
    return _run_capture(events_df, "long_running", work_dir, pacing).drop(CALL_STACK)


def io_activity_capture(
    spark: SparkSession,
    data_dir: str,
    file_id: int = 1,
    work_dir: str | None = None,
    pacing: Pacing = UNTIL_IDLE,
) -> DataFrame:
    """Capture all file writes and log flushes, plus reads of `file_id` with their SQL text."""
    fields = {
        "file_id": "long",
        "size": "long",
        "duration": "long",
        "sql_text": "string",
    }
    rules = [
        EventRule("file_read_completed", col("file_id") == file_id),
        EventRule("file_write_completed", omit=["sql_text"]),
        EventRule("databases_log_flush", omit=["sql_text"]),
    ]
    events_df = select_events(stream_export(spark, data_dir, EVENTS), fields, rules)
    return _run_capture(events_df, "io_activity", work_dir, pacing)


def size_change_capture(
    spark: SparkSession,
    data_dir: str,
    database: str = "SQLSize",
    work_dir: str | None = None,
    pacing: Pacing = UNTIL_IDLE,
) -> DataFrame:
    """Capture file size changes for one database, with the user and statement that caused them."""
    fields = {
        "database_name": "string",
        "file_id": "long",
        "size_change_kb": "long",
        "username": "string",
        "sql_text": "string",
    }
    rules = [
        EventRule(
            "database_file_size_change", isin_ignore_case("database_name", database)
        )
    ]
    events_df = select_events(stream_export(spark, data_dir, EVENTS), fields, rules)
    return _run_capture(events_df, "size_change", work_dir, pacing).drop("event_name")


def problem_query_capture(
    spark: SparkSession,
    data_dir: str,
    host: str = "ws-0007",
    statement_us: int = 1_000,
    resume: bool = False,
    work_dir: str | None = None,
    pacing: Pacing = UNTIL_IDLE,
) -> DataFrame:
    """Capture the event XML of one host's slow statements and build a report from the files.

    Any existing capture is overwritten unless `resume` is true.
    """
    is_problem_query = (col("duration") > statement_us) & isin_ignore_case(
        "client_hostname", host
    )
    events_df = select_events(
        stream_export(spark, data_dir, EVENTS),
        {"duration": "long", "client_hostname": "string"},
        [EventRule("sql_statement_completed", is_problem_query)],
        greatest=True,
        keep_xml=True,
    )
    capture = Capture(spark, resolve_work_folder(spark, work_dir), "problem_query")
    if not resume:
        capture.create(events_df.schema, replace=True)
    capture.start(events_df, pacing).awaitTermination()

    report_fields = (
        "duration",
        "logical_reads",
        "row_count",
        *CLIENT_FIELDS,
        ACTIVITY_STEP,
    )
    servers_df = read_export(spark, data_dir, SERVERS)
    captured_df = with_local_time(capture.read("*.parquet"), servers_df, "ts")
    report_df = captured_df.withColumn(
        "fields", event_fields("event_data", report_fields, greatest=True)
    ).select("event_id", "server_name", "actual_time", "fields.*")
    return stage(report_df).orderBy("actual_time", ACTIVITY_STEP, "event_id")


# Monitors


def stream_session_context(
    spark: SparkSession,
    data_dir: str,
    fields_by_event: Mapping[str, Collection[str]] | None = None,
    work_dir: str | None = None,
    pacing: Pacing = UNTIL_IDLE,
) -> DataFrame:
    """Enrich each event with its session's last known user and store the result.

    Events carry only a session ID, and IDs are reused, so this is an as-of join to the latest
    sample of that session at or before the event.
    """
    folder = f"{resolve_work_folder(spark, work_dir)}/session_context"
    context = SessionContext(
        read_export(spark, data_dir, SESSIONS), folder, fields_by_event
    )
    context.start(stream_export(spark, data_dir, EVENTS), pacing).awaitTermination()
    return context.read()


def stream_recent_events(
    spark: SparkSession,
    data_dir: str,
    budget_bytes: int = 4096,
    work_dir: str | None = None,
    pacing: Pacing = UNTIL_IDLE,
) -> DataFrame:
    """Keep each server's latest events in a ring buffer of at most `budget_bytes`.

    Provides a cheap view of a server's recent activity without retaining its full history.
    """
    folder = f"{resolve_work_folder(spark, work_dir)}/ring_buffers/{budget_bytes}_bytes"
    buffers = RingBuffers(spark, folder, budget_bytes)
    buffers.start(stream_export(spark, data_dir, EVENTS), pacing).awaitTermination()
    return buffers.read()


def stream_activity_groups(
    spark: SparkSession,
    data_dir: str,
    gap_seconds: float = 30,
    work_dir: str | None = None,
    pacing: Pacing = UNTIL_IDLE,
) -> DataFrame:
    """Group each activity's events into session windows and report their size and duration.

    This correlates all events caused by one request, such as its statements, waits and reads.
    """
    folder = (
        f"{resolve_work_folder(spark, work_dir)}/activity_groups/gap_{gap_seconds:g}s"
    )
    groups = ActivityGroups(spark, folder, timedelta(seconds=gap_seconds))
    groups.start(stream_export(spark, data_dir, EVENTS), pacing).awaitTermination()
    return groups.read()


def bounded_activity_groups(
    spark: SparkSession,
    data_dir: str,
    gap_seconds: float = 30,
    lateness: str = "3 days",
    work_dir: str | None = None,
    pacing: Pacing = UNTIL_IDLE,
) -> DataFrame:
    """Group each activity's events into session windows, using a watermark to bound state.

    A variant of `stream_activity_groups` for long-running streams: state does not keep growing,
    but events that arrive later than `lateness` are dropped.
    """
    folder = f"{resolve_work_folder(spark, work_dir)}/bounded_activity_groups/gap_{gap_seconds:g}s"
    groups = BoundedActivityGroups(
        spark, folder, lateness, timedelta(seconds=gap_seconds)
    )
    groups.start(stream_export(spark, data_dir, EVENTS), pacing).awaitTermination()
    return groups.read()


def stream_activity_rates(
    spark: SparkSession,
    data_dir: str,
    width_seconds: float = 10,
    slide_seconds: float | None = None,
    work_dir: str | None = None,
    pacing: Pacing = UNTIL_IDLE,
) -> DataFrame:
    """Compute per-second request, wait and file I/O rates for each server and time window."""
    width = timedelta(seconds=width_seconds)
    slide = timedelta(seconds=slide_seconds or width_seconds)
    window_label = f"{width.total_seconds():g}s_every_{slide.total_seconds():g}s"
    folder = f"{resolve_work_folder(spark, work_dir)}/activity_rates/{window_label}"
    rates = ActivityRates(spark, folder, width, slide)
    rates.start(stream_export(spark, data_dir, EVENTS), pacing).awaitTermination()
    return rates.read()


# Alerts


def severity_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pacing: Pacing = UNTIL_IDLE,
) -> DataFrame:
    """Queue one notification per operator for each alert triggered by a log line.

    Each notification is written exactly once to an outbox table for a mailer to consume.
    """
    folder = f"{resolve_work_folder(spark, work_dir)}/alerts"
    outbox = AlertOutbox(read_export(spark, data_dir, SERVERS), folder)
    outbox.start(stream_export(spark, data_dir, ERROR_LOG), pacing).awaitTermination()
    return outbox.read()


def stream_alert_throttle(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pacing: Pacing = UNTIL_IDLE,
) -> DataFrame:
    """Throttle each alert by its delay between responses and return the firings that are sent.

    Errors come in bursts, and operators should be notified once per burst. Each sent firing
    includes the number of firings suppressed before it.
    """
    folder = f"{resolve_work_folder(spark, work_dir)}/throttled_alerts"
    throttle = AlertThrottle(read_export(spark, data_dir, SERVERS), folder)
    throttle.start(stream_export(spark, data_dir, ERROR_LOG), pacing).awaitTermination()
    return throttle.read()


# Replicas of the people table


def _people_from_backup(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the people table from its full backup, creating the backup on the first run."""
    store = BackupStore(spark, f"{folder}/backups")
    if not store.sets():
        store.full_backup({PEOPLE.name: read_export(spark, data_dir, PEOPLE)})
    return store.read(store.latest_base(), PEOPLE.name)


def log_shipping(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pacing: Pacing = UNTIL_IDLE,
) -> DataFrame:
    """Bring a standby of the people table up to date by copying and restoring log files.

    The standby is initialized from a full backup. `last_lsn` identifies each row's latest change.
    """
    folder = f"{resolve_work_folder(spark, work_dir)}/log_shipping"
    log_df = stream_export(spark, data_dir, PEOPLE_LOG)
    shipping = LogShipping(spark, folder, Article(log_df.schema, PEOPLE_KEY))
    shipping.standby.initialize(_people_from_backup(spark, data_dir, folder))
    shipping.run(log_df, pacing)
    return shipping.standby.read({"last_lsn": "lsn"})


@leaves_no_stages
def transactional_replication(
    spark: SparkSession,
    data_dir: str,
    publisher: str = PUBLISHER,
    work_dir: str | None = None,
    pacing: Pacing = UNTIL_IDLE,
) -> DataFrame:
    """Initialize a subscriber from a people snapshot and apply the publisher's committed changes.

    Snapshot rows that violate the key constraint are quarantined, as changes cannot target them.
    """
    folder = f"{resolve_work_folder(spark, work_dir)}/transactional"
    log_df = stream_export(spark, data_dir, PEOPLE_LOG)
    article = Article(log_df.schema, PEOPLE_KEY, where=col("site") == publisher)
    subscriber = Replica(spark, f"{folder}/subscriber", article)
    subscriber.initialize(read_export(spark, data_dir, PEOPLE), keyed=True)
    distributor = Distributor(spark, f"{folder}/distribution", article)
    distributor.start(log_df, [subscriber], pacing).awaitTermination()
    return subscriber.read({"last_lsn": "lsn"})


def peer_to_peer_replication(
    spark: SparkSession,
    data_dir: str,
    sites: Sequence[str] = SITES,
    work_dir: str | None = None,
    pacing: Pacing = UNTIL_IDLE,
) -> DataFrame:
    """Replicate every site's committed changes to the given sites and return the converged table.

    A site omitted from one run catches up in the next run that includes it.
    """
    folder = f"{resolve_work_folder(spark, work_dir)}/peer_to_peer"
    log_df = stream_export(spark, data_dir, PEOPLE_LOG)
    article = Article(
        log_df.schema, PEOPLE_KEY, precedence=changes.timestamp_precedence()
    )
    peers = [Replica(spark, f"{folder}/sites/{site}", article) for site in sites]
    backup_df = _people_from_backup(spark, data_dir, folder)
    run_concurrently(spark, lambda peer: peer.initialize(backup_df), peers)
    distributor = Distributor(spark, f"{folder}/distribution", article)
    distributor.start(log_df, peers, pacing).awaitTermination()
    return peers[0].read({"origin_site": "site", "origin_lsn": "lsn"})
