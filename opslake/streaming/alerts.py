"""Trigger alerts from server logs, generate operator notifications and throttle repeat firings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opslake.functions import is_true
from opslake.operators.compare import net_surplus
from opslake.operators.joins import build_in_filter, fan_out_join, skew_join
from opslake.operators.nested import unnest
from opslake.operators.ordered import first_per_group
from opslake.operators.throttle import throttle
from opslake.reports.alerts import get_enabled_alerts, match_alert_firings
from opslake.reports.logs import SERVER_LOG
from opslake.sources.schemas import SERVER_KEY
from opslake.sources.workspace import Stager, temporary_stages
from opslake.streaming.runner import CONTINUOUSLY, Inbox, Pacing
from opslake.streaming.sinks import BatchTable, sorted_by

# Alert names are not unique, so an alert is keyed by its position in the server's alert list.
ALERT_KEY = (*SERVER_KEY, "alert_number", "delay")
_LOG_POSITION_TYPE = "struct<ts: timestamp_ntz, line_id: long>"
_LOG_LINE_SCHEMA = (
    "line_id long, server_name string, ts timestamp_ntz, error_number int, severity int"
)


def _filter_alert_candidates(log_lines: DataFrame, schema: StructType) -> DataFrame:
    has_error_info = isnotnull("error_number") | isnotnull("severity")
    return log_lines.filter((col("kind") == SERVER_LOG) & has_error_info).select(
        *schema.names
    )


def _log_position() -> Column:
    return struct("ts", "line_id")


def _read_rows_for_alerts(
    table: BatchTable, alerts: DataFrame, predicate: Column | bool = True
) -> DataFrame:
    """Read a table's rows for the given alerts, filtering before the read-time aggregation."""
    alert_keys = alerts.select(*ALERT_KEY)
    return table.read(
        lambda df: skew_join(df.filter(lit(predicate)), alert_keys, ALERT_KEY, "semi")
    )


class AlertOutbox:
    """Records one notification per alert firing and enabled recipient. Does not send email."""

    def __init__(self, servers: DataFrame, folder: str):
        spark = servers.sparkSession
        self._alerts = get_enabled_alerts(servers)
        self._line = StructType.fromDDL(f"{_LOG_LINE_SCHEMA}, text string")
        self._inbox = Inbox(spark, f"{folder}/inbox", self._line, "line_id")
        self._outbox = BatchTable(
            spark,
            f"{folder}/outbox",
            "line_id long, server_name string, ts timestamp_ntz, alert_name string, "
            "error_number int, severity int, operator_name string, email_address string, "
            "text string",
        )

    def start(
        self, log_lines: DataFrame, options: Pacing = CONTINUOUSLY
    ) -> StreamingQuery:
        """Start or resume processing the log stream."""
        return self._inbox.start(
            _filter_alert_candidates(log_lines, self._line), options, self._notify
        )

    def _notify(self, log_lines: DataFrame, batch_id: int) -> None:
        notifications = unnest(
            match_alert_firings(log_lines, self._alerts), "recipients", "recipient"
        )
        enabled = notifications.filter(col("recipient.enabled") == 1)
        self._outbox.add(enabled.select("*", "recipient.*"), batch_id)

    def read(self) -> DataFrame:
        """Return all notifications recorded so far."""
        return self._outbox.read()


class AlertThrottle:
    """Throttles each alert so that its sent firings are separated by its configured delay.

    A small state table tracks progress per alert. Each micro-batch resumes from that state without
    reading history and writes only the alerts it triggers. History is read only for an alert with a
    late-arriving firing: its subsequent throttling decisions are recomputed, and any that are no
    longer valid are retracted.
    """

    def __init__(self, servers: DataFrame, folder: str):
        self._spark = servers.sparkSession
        self._alerts = get_enabled_alerts(servers)
        self._line = StructType.fromDDL(_LOG_LINE_SCHEMA)
        self._inbox = Inbox(self._spark, f"{folder}/inbox", self._line, "line_id")
        self._sent = BatchTable(
            self._spark,
            f"{folder}/sent",
            "server_name string, alert_number int, delay int, alert_name string, "
            "line_id long, ts timestamp_ntz, suppressed_before long, surplus long",
            fold=net_surplus,
            merge=sorted_by(*ALERT_KEY, "ts"),
        )
        self._progress = BatchTable(
            self._spark,
            f"{folder}/progress",
            f"server_name string, alert_number int, delay int, last_sent {_LOG_POSITION_TYPE}, "
            f"last_fired {_LOG_POSITION_TYPE}, suppressed long, batch_id long",
            fold=lambda df: first_per_group(df, ALERT_KEY, [desc("batch_id")]),
            merge=sorted_by(*ALERT_KEY),
        )

    def start(
        self, log_lines: DataFrame, options: Pacing = CONTINUOUSLY
    ) -> StreamingQuery:
        """Start or resume processing the log stream. Alert definitions must match earlier runs."""
        return self._inbox.start(
            _filter_alert_candidates(log_lines, self._line), options, self._decide
        )

    def _decide(self, log_lines: DataFrame, batch_id: int) -> None:
        unthrottled = match_alert_firings(
            log_lines, self._alerts.filter(col("delay") == 0)
        )
        unthrottled = unthrottled.withColumns(
            {"suppressed_before": lit(0), "surplus": lit(1)}
        )
        firings = self._delayed(log_lines)
        if self._sent.last_batch() != batch_id:
            with temporary_stages(self._spark) as stage:
                throttled = (
                    self._carry_on(firings, stage)
                    if batch_id
                    else self._send(firings, stage)
                )
                self._sent.add(
                    throttled.unionByName(unthrottled.select(*throttled.columns)),
                    batch_id,
                )
        self._advance(
            firings, self._sent.last_added().filter(col("delay") > 0), batch_id
        )

    def _delayed(self, log_lines: DataFrame) -> DataFrame:
        firings = match_alert_firings(log_lines, self._alerts.filter(col("delay") > 0))
        return firings.select(*ALERT_KEY, "ts", "line_id", lit(1).alias("count"))

    def _send(self, firings: DataFrame, stage: Stager) -> DataFrame:
        alert_names = self._alerts.select(*ALERT_KEY, "alert_name")
        sent = throttle(firings, ALERT_KEY, stage)
        return skew_join(sent, alert_names, ALERT_KEY).withColumn("surplus", lit(1))

    def _carry_on(self, firings: DataFrame, stage: Stager) -> DataFrame:
        """Return the sent records to insert (`surplus` 1) or retract (-1) given the new firings."""
        state = firings.groupBy(*ALERT_KEY).agg(
            F.min(_log_position()).alias("earliest_new")
        )
        state = stage(
            state.join(
                _read_rows_for_alerts(self._progress, state), list(ALERT_KEY), "left"
            )
        )
        is_late = is_true(col("earliest_new") < col("last_fired"))
        # Seed the throttle with each alert's last sent firing, counting those suppressed since.
        seed_firings = state.filter(~is_late & isnotnull("last_sent")).select(
            *ALERT_KEY, "last_sent.*", (col("suppressed") + 1).alias("count")
        )
        late_alerts = state.filter(is_late)
        retractions = self._sent.read().limit(0)
        if not late_alerts.isEmpty():
            replayed, retractions = self._history(late_alerts, stage)
            firings = skew_join(firings, late_alerts, ALERT_KEY, "anti").unionByName(
                replayed
            )
        changes = self._send(firings.unionByName(seed_firings), stage).unionByName(
            retractions
        )
        is_affected = _log_position() >= col("earliest_new")
        return (
            skew_join(changes, state, ALERT_KEY)
            .filter(is_affected)
            .select(*changes.columns)
        )

    def _history(
        self, late_alerts: DataFrame, stage: Stager
    ) -> tuple[DataFrame, DataFrame]:
        """Return the firings to replay and the retractions of previously sent firings.

        Each alert is replayed from its last sent firing that the late data does not affect.
        """
        server_filter = build_in_filter(late_alerts, "server_name")
        sent = stage(_read_rows_for_alerts(self._sent, late_alerts, server_filter))
        is_unaffected = isnotnull("ts") & (_log_position() < col("earliest_new"))
        replay_starts = stage(
            fan_out_join(
                late_alerts.select(*ALERT_KEY, "earliest_new"), sent, ALERT_KEY
            )
            .groupBy(*ALERT_KEY, "earliest_new")
            .agg(
                coalesce(
                    F.max(when(is_unaffected, _log_position())), "earliest_new"
                ).alias("restart")
            )
        )
        min_replay_ts = replay_starts.agg(F.min("restart.ts").cast("string")).first()[0]
        replay_filter = server_filter & (
            col("ts") >= lit(min_replay_ts).cast("timestamp_ntz")
        )
        firings = skew_join(
            self._delayed(self._inbox.read().filter(replay_filter)),
            replay_starts,
            ALERT_KEY,
        )
        retractions = skew_join(
            sent.filter(replay_filter), replay_starts, ALERT_KEY, "semi"
        )
        return (
            firings.filter(_log_position() >= col("restart")).drop(
                "earliest_new", "restart"
            ),
            retractions.withColumn("surplus", lit(-1)),
        )

    def _advance(self, firings: DataFrame, changes: DataFrame, batch_id: int) -> None:
        """Update per-alert state. A firing counts as suppressed until a sent one accounts for it."""
        reported_count = col("surplus") * (col("suppressed_before") + 1)
        updates = (
            firings.withColumns(
                {"last_fired": _log_position(), "suppressed": col("count")}
            ),
            changes.withColumns(
                {
                    "last_sent": when(col("surplus") > 0, _log_position()),
                    "suppressed": -reported_count,
                }
            ).withColumn("is_news", isnotnull("last_sent")),
        )
        alert_keys = firings.select(*ALERT_KEY).distinct()
        state = _read_rows_for_alerts(self._progress, alert_keys).withColumn(
            "is_news", lit(False)
        )
        for update in updates:
            state = state.unionByName(update, allowMissingColumns=True)
        new_state = state.groupBy(*ALERT_KEY).agg(
            F.max(struct("is_news", "last_sent"))["last_sent"].alias("last_sent"),
            F.max("last_fired").alias("last_fired"),
            F.sum("suppressed").alias("suppressed"),
        )
        self._progress.add(new_state.withColumn("batch_id", lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """Return all sent firings, each with the number suppressed since the previous one."""
        return self._sent.read().select(
            *SERVER_KEY, "alert_name", "line_id", "ts", "suppressed_before"
        )
