"""Event stream jobs: windowed rates, activity sessionization and session context enrichment."""

from collections.abc import Collection, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from opslake.functions import is_true
from opslake.functions.numbers import BYTES_PER_MB, null_to_zero
from opslake.functions.times import micros_between
from opslake.functions.xml import event_fields
from opslake.operators.joins import as_of_join, skew_join
from opslake.reports.events import ACTIVITY_STEP
from opslake.sources.schemas import SERVER_KEY, SESSION_KEY
from opslake.sources.workspace import temporary_stages
from opslake.streaming.captures import EVENT_HEADER
from opslake.streaming.runner import CONTINUOUSLY, BatchHandler, Inbox, Pacing
from opslake.streaming.sightings import SESSION_SLOT_KEY, SessionSampleHistory
from opslake.streaming.sinks import BatchTable

REQUEST_EVENTS = ("rpc_completed", "sql_batch_completed")
WAIT_EVENTS = ("wait_info",)
FILE_EVENTS = ("file_read_completed", "file_write_completed")
CONTEXT_FIELDS = ("login_name", "host_name", "program_name")
ACTIVITY_KEY = (*SERVER_KEY, "activity_id")
BURST_SCHEMA = (
    "server_name string, activity_id string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, event_count long"
)


def _start_deduplicated_stream(
    events: DataFrame, batch_handler: BatchHandler, folder: str, options: Pacing
) -> StreamingQuery:
    inbox = Inbox(events.sparkSession, f"{folder}/inbox", events.schema, "event_id")
    return inbox.start(events, options, batch_handler)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark time windows."""
    return f"{duration // timedelta(microseconds=1)} microseconds"


def with_activity(events: DataFrame) -> DataFrame:
    """Select each event's ID, server, timestamp and `activity_id` (without the `-<step>` suffix)."""
    activity_step = event_fields("event_data", [ACTIVITY_STEP])[ACTIVITY_STEP]
    activity_id = regexp_replace(activity_step, r"-[^-]*+\z", "").alias("activity_id")
    return events.select("event_id", *SERVER_KEY, "ts", activity_id)


class ActivityRates:
    """Computes per-second request, wait and file I/O rates for each server and time window.

    Each micro-batch appends partial counts that are summed on read, so late events need no rewrite.
    """

    _TOTALS = ("event_count", "requests", "waits", "io_bytes")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width: timedelta = timedelta(seconds=10),
        slide: timedelta | None = None,
    ):
        self._folder = folder
        self._width = width
        self._slide = slide or width
        self._counts = BatchTable(
            spark,
            f"{folder}/counts",
            "server_name string, window_start timestamp_ntz, "
            "event_count long, requests long, waits long, io_bytes double",
            fold=self._add_up,
        )

    def _add_up(self, counts: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in self._TOTALS]
        return counts.groupBy(*SERVER_KEY, "window_start").agg(*totals)

    def start(
        self, events: DataFrame, options: Pacing = CONTINUOUSLY
    ) -> StreamingQuery:
        """Start or resume the aggregation query. XML is parsed only for file events."""
        file_event_xml = when(col("event_name").isin(*FILE_EVENTS), col("event_data"))
        size = event_fields(file_event_xml, ["size"])["size"].try_cast("long")
        events_with_size = events.select(*EVENT_HEADER, size.alias("size"))
        return _start_deduplicated_stream(
            events_with_size, self._count, self._folder, options
        )

    def _count(self, events: DataFrame, batch_id: int) -> None:
        window = F.window(
            "ts", format_interval(self._width), format_interval(self._slide)
        )
        counts = events.groupBy(*SERVER_KEY, window).agg(
            count("*").alias("event_count"),
            count_if(col("event_name").isin(*REQUEST_EVENTS)).alias("requests"),
            count_if(col("event_name").isin(*WAIT_EVENTS)).alias("waits"),
            F.sum(null_to_zero("size").cast("double")).alias("io_bytes"),
        )
        self._counts.add(
            counts.withColumn("window_start", col("window.start")), batch_id
        )

    def read(self) -> DataFrame:
        """Return the rates for all windows so far, including the most recent ones."""
        window_seconds = self._width.total_seconds()
        return self._counts.read().select(
            *SERVER_KEY,
            "window_start",
            "event_count",
            (col("requests") / window_seconds).alias("requests_per_second"),
            (col("waits") / window_seconds).alias("waits_per_second"),
            (col("io_bytes") / BYTES_PER_MB / window_seconds).alias("io_mb_per_second"),
        )


class ActivityGroups:
    """Sessionizes each activity's events into bursts, split by inactivity longer than `gap`.

    Each micro-batch appends its own bursts, and those within `gap` of each other are merged on read.
    Bursts are therefore never finalized: a late event can still extend one or merge two.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(seconds=30)
    ):
        self._folder, self._gap = folder, gap
        self._bursts = BatchTable(
            spark, f"{folder}/bursts", BURST_SCHEMA, fold=self._join_touching
        )

    def _join_touching(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy(*ACTIVITY_KEY).orderBy("started_at")
        prev_max_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "is_first", ~is_true(col("started_at") <= prev_max_end + lit(self._gap))
            )
            .withColumn("burst", count_if("is_first").over(window))
            .groupBy(*ACTIVITY_KEY, "burst")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("event_count").alias("event_count"),
            )
        )

    def start(
        self, events: DataFrame, options: Pacing = CONTINUOUSLY
    ) -> StreamingQuery:
        """Start or resume the sessionization query."""
        return _start_deduplicated_stream(
            with_activity(events), self._group, self._folder, options
        )

    def _group(self, events: DataFrame, batch_id: int) -> None:
        # Events in the same tumbling window of length `gap` always share a burst. Pre-aggregating
        # reduces even the busiest activity to one row per window before the sort.
        intervals = (
            events.filter(isnotnull("activity_id"))
            .groupBy(*ACTIVITY_KEY, F.window("ts", format_interval(self._gap)))
            .agg(
                F.min("ts").alias("started_at"),
                F.max("ts").alias("ended_at"),
                count("*").alias("event_count"),
            )
        )
        self._bursts.add(self._join_touching(intervals), batch_id)

    def read(self) -> DataFrame:
        """Return all bursts so far, including those still in progress."""
        duration = micros_between("started_at", "ended_at").alias("duration_us")
        bursts = self._bursts.read()
        return bursts.select(
            *ACTIVITY_KEY, "started_at", "ended_at", duration, "event_count"
        )


class SessionContext:
    """Enriches events with their session's last known login, host and program as of event time.

    `fields_by_event` limits the added fields per event name. Unlisted events get all fields.

    The stream's first micro-batch (the backlog) is joined against all session samples. Later
    batches, including those after a restart, read only the `SessionSampleHistory` samples that are
    valid at their event times.
    """

    def __init__(
        self,
        sessions: DataFrame,
        folder: str,
        fields_by_event: Mapping[str, Collection[str]] | None = None,
    ):
        self._sessions = sessions.select(*SESSION_KEY, *CONTEXT_FIELDS)
        self._folder = folder
        self._fields_by_event = fields_by_event or {}
        self._sightings = SessionSampleHistory(self._sessions, f"{folder}/sightings")
        self._is_refreshed = False
        self._target = BatchTable(
            sessions.sparkSession,
            f"{folder}/events",
            "event_id long, server_name string, ts timestamp_ntz, event_name string, "
            "session_id long, context_time timestamp_ntz, "
            "login_name string, host_name string, program_name string",
        )

    def start(
        self, events: DataFrame, options: Pacing = CONTINUOUSLY
    ) -> StreamingQuery:
        """Start or resume the enrichment query."""
        headers, self._is_refreshed = events.select(*EVENT_HEADER, "session_id"), False
        return _start_deduplicated_stream(headers, self._attach, self._folder, options)

    def _samples_for(self, events: DataFrame) -> DataFrame:
        if not self._is_refreshed:
            self._sightings.refresh()
            self._is_refreshed = True
        return self._sightings.holding_at(events, "ts")

    def _attach(self, events: DataFrame, batch_id: int) -> None:
        def null_if_excluded(field: str) -> Column:
            event_fields = self._fields_by_event.items()
            excluded_events = [
                name for name, fields in event_fields if field not in fields
            ]
            return when(~col("event_name").isin(excluded_events), col(field))

        session_keys = events.select(*SESSION_SLOT_KEY).distinct()
        with temporary_stages(events.sparkSession) as stage:
            samples = self._samples_for(events) if batch_id else self._sessions
            matched_samples = skew_join(
                samples, session_keys, SESSION_SLOT_KEY, "semi"
            ).distinct()
            enriched = as_of_join(
                events, matched_samples, SESSION_SLOT_KEY, "ts", "captured_at", stage
            )
            masked = enriched.withColumns(
                {name: null_if_excluded(name) for name in CONTEXT_FIELDS}
            )
            self._target.add(
                masked.withColumnRenamed("captured_at", "context_time"), batch_id
            )

    def read(self) -> DataFrame:
        """Return all events processed so far, with their session context."""
        return self._target.read()
