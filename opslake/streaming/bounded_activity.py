"""Sessionize activity events into bursts, using a watermark to keep Spark's state bounded."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, session_window, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from opslake.functions.times import epoch_micros, micros_between
from opslake.streaming.activity import (
    ACTIVITY_KEY,
    BURST_SCHEMA,
    format_interval,
    with_activity,
)
from opslake.streaming.runner import CONTINUOUSLY, Pacing, start_batches
from opslake.streaming.sinks import BatchTable

_MEASURES = ("started_at", "ended_at", "event_count")


class BoundedActivityGroups:
    """A variant of `ActivityGroups` for long-running streams that can drop very late events.

    State is retained only for events and bursts within the watermark delay `lateness` (for example,
    "3 days"). Older bursts are finalized and emitted once, and events behind the watermark may be
    dropped. If no event arrives that late, the result matches `ActivityGroups`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness: str,
        gap: timedelta = timedelta(seconds=30),
    ):
        self._spark = spark
        self._folder = folder
        self._lateness = lateness
        self._gap = gap
        self._final = BatchTable(spark, f"{folder}/final_bursts", BURST_SCHEMA)

    def start(
        self, events: DataFrame, options: Pacing = CONTINUOUSLY
    ) -> StreamingQuery:
        """Start or resume the sessionization query."""
        bursts = (
            with_activity(events)
            .withColumn("instant", timestamp_micros(epoch_micros("ts")))
            .withWatermark("instant", self._lateness)
            .filter(isnotnull("activity_id"))
            .dropDuplicates(["event_id", "instant"])
            .groupBy(
                *ACTIVITY_KEY, session_window("instant", format_interval(self._gap))
            )
            .agg(F.min("ts"), F.max("ts"), count("*"))
        )
        finalized_bursts = bursts.drop("session_window").toDF(*ACTIVITY_KEY, *_MEASURES)
        return start_batches(finalized_bursts, self._store, self._folder, options)

    def _store(self, bursts: DataFrame, batch_id: int) -> None:
        if batch_id == self._final.last_batch():
            # Force evaluation of a replayed batch, since state only updates when it is computed.
            bursts.write.format("noop").mode("append").save()
        self._final.add(bursts, batch_id)

    def final_bursts(self) -> DataFrame:
        """Return the finalized bursts, which new events can no longer change."""
        return self._final.read()

    def _open_bursts(self, batch_id: int) -> DataFrame:
        reader = self._spark.read.format("statestore").option("batchId", batch_id)
        state = reader.load(f"{self._folder}/checkpoint").select("value.*")
        # Each state row holds the grouping key followed by the three aggregation buffer values.
        return state.select(*ACTIVITY_KEY, *state.columns[-3:]).toDF(
            *ACTIVITY_KEY, *_MEASURES
        )

    def read(self) -> DataFrame:
        """Return all finalized and open bursts as of the last completed micro-batch."""
        bursts = self.final_bursts()
        table = self._final.table
        if table.exists():
            version = table.version()
            bursts = table.read(version).unionByName(
                self._open_bursts(version.notes["batch_id"])
            )
        duration = micros_between("started_at", "ended_at").alias("duration_us")
        return bursts.select(
            *ACTIVITY_KEY, "started_at", "ended_at", duration, "event_count"
        )
