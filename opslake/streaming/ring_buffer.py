"""Retain each server's latest events within a memory budget."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from opslake.sources.schemas import SERVER_KEY
from opslake.streaming.captures import EVENT_HEADER
from opslake.streaming.runner import CONTINUOUSLY, Pacing, start_batches
from opslake.streaming.sinks import BatchTable


def _latest_first_window(*partition_columns: str) -> WindowSpec:
    return Window.partitionBy(*partition_columns).orderBy(desc("ts"), desc("event_id"))


class RingBuffers:
    """Per-server ring buffers whose only state is their contents and the latest evicted event.

    That event is a permanent cutoff: older events are excluded, even late or redelivered ones that
    are small enough to fit.
    """

    def __init__(self, spark: SparkSession, folder: str, budget_bytes: int = 4096):
        self._folder, self._budget = folder, budget_bytes
        self._lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._buffers = BatchTable(
            spark,
            f"{folder}/buffers",
            "server_name string, position int, event_id long, ts timestamp_ntz, "
            "event_name string, size_bytes long, buffered_bytes long",
        )

    def start(
        self, events_df: DataFrame, options: Pacing = CONTINUOUSLY
    ) -> StreamingQuery:
        """Start or resume buffering, skipping events whose payload is null or exceeds the budget."""
        size_bytes = octet_length("event_data").cast("long")
        sized_df = events_df.filter(size_bytes <= self._budget).select(
            *EVENT_HEADER, size_bytes.alias("size_bytes")
        )
        return start_batches(sized_df, self._absorb, self._folder, options)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # To handle skew, trim salted partitions in parallel before the final per-server trim. An
        # event that does not fit within a subset of a server's events cannot fit in the full set.
        events_df = self._buffers.read().select(*batch_df.columns).unionByName(batch_df)
        salted_window = _latest_first_window(*SERVER_KEY, "lane")
        deduplicated_df = (
            events_df.withColumn("lane", pmod(xxhash64("event_id"), self._lanes))
            .withColumn(
                "is_repeat",
                lag("event_id").over(salted_window).eqNullSafe(col("event_id")),
            )
            .filter(~col("is_repeat"))
        )
        candidates_df = self._trim(deduplicated_df, salted_window)
        self._buffers.replace(
            self._trim(candidates_df, _latest_first_window(*SERVER_KEY)), batch_id
        )

    def _trim(self, events_df: DataFrame, window: WindowSpec) -> DataFrame:
        ranked_df = events_df.withColumns(
            {
                "position": row_number().over(window),
                "buffered_bytes": F.sum("size_bytes").over(window),
            }
        )
        return ranked_df.filter(
            col("buffered_bytes") - col("size_bytes") <= self._budget
        )

    def read(self) -> DataFrame:
        """Return the buffered events as of the last batch. Safe to call while the stream runs."""
        return self._buffers.read().filter(col("buffered_bytes") <= self._budget)
