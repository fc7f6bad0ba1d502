"""Start streaming queries and deduplicate their rows across micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opslake.functions.times import epoch_micros
from opslake.operators.joins import build_range_filter
from opslake.sources.workspace import temporary_stages
from opslake.streaming.sinks import BatchTable, sorted_by, with_batch_id

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pacing:
    """Trigger and watermark settings for a streaming query.

    The query polls for new files every `latency` until stopped. With `until_idle`, it processes the
    available files and terminates. By default, late rows are never dropped. Setting a `lateness`
    watermark, such as "3 days", speeds up batches, but rows later than that may be dropped.
    Replicas and ring buffers need no watermark and ignore this setting.
    """

    latency: str = "1 second"
    until_idle: bool = False
    lateness: str | None = None


CONTINUOUSLY = Pacing()
UNTIL_IDLE = Pacing(until_idle=True)


def start_batches(
    stream_df: DataFrame, handler: BatchHandler, folder: str, options: Pacing
) -> StreamingQuery:
    """Call `handler` for each micro-batch, resuming from the checkpoint in `folder`."""
    trigger = (
        {"availableNow": True}
        if options.until_idle
        else {"processingTime": options.latency}
    )
    writer = stream_df.writeStream.foreachBatch(handler).trigger(**trigger)
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


class Inbox:
    """A table that stores a stream's rows, deduplicated across micro-batches.

    Duplicates can arrive arbitrarily late, and tracking every ID would make streaming state grow
    without bound. Each batch is therefore checked against the stored IDs within its own ID range,
    like an insert-only merge. If `lateness` is set, watermark-bounded state is used instead.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, id_column: str
    ):
        self._spark = spark
        self._folder = folder
        self._id = id_column
        self._stored = BatchTable(
            spark, f"{folder}/rows", with_batch_id(schema), merge=sorted_by(id_column)
        )

    def read(self, **options: str) -> DataFrame:
        """Return all rows stored so far."""
        return self._stored.read(**options).drop("batch_id")

    def start(
        self, stream_df: DataFrame, options: Pacing, handler: BatchHandler | None = None
    ) -> StreamingQuery:
        """Store each batch's new rows and pass them to `handler`. Event time comes from `ts`."""
        if options.lateness:
            timestamped_df = stream_df.withColumn(
                "_instant", timestamp_micros(epoch_micros("ts"))
            )
            watermarked_df = timestamped_df.withWatermark("_instant", options.lateness)
            stream_df = watermarked_df.dropDuplicatesWithinWatermark([self._id]).drop(
                "_instant"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_stages(self._spark) as stage:
                if options.lateness:
                    # Materialize even replayed batches: state only advances when they are computed.
                    new_df = stage(batch_df)
                elif self._stored.last_batch() < 0:
                    new_df = batch_df.distinct()
                else:
                    new_df = self._unseen(stage(batch_df.distinct()))
                tagged_df = new_df.withColumn("batch_id", lit(batch_id))
                self._stored.add(tagged_df.sortWithinPartitions(self._id), batch_id)
            if handler:
                inserted_df = self._stored.read().filter(col("batch_id") == batch_id)
                handler(inserted_df.drop("batch_id"), batch_id)

        return start_batches(stream_df, process_batch, self._folder, options)

    def _unseen(self, batch_df: DataFrame) -> DataFrame:
        existing_df = self.read().filter(build_range_filter(batch_df, self._id))
        # Find duplicates first so Spark can broadcast a small batch instead of shuffling history.
        return batch_df.join(
            existing_df.join(batch_df, self._id, "semi"), self._id, "anti"
        )
