"""Keep a standby up to date using independent jobs to copy and restore log files."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opslake.sources import files
from opslake.sources.journal import Journal
from opslake.sources.workspace import temporary_stages
from opslake.streaming.replicas import Article, Distributor, Replica
from opslake.streaming.runner import CONTINUOUSLY, Pacing, start_batches


def _latest_log_file() -> Column:
    return F.max(struct("log_file_time", "log_file"))["log_file"].alias("file")


class LogShipping:
    """Manages the destination directory, the standby replica, and copy and restore progress."""

    def __init__(self, spark: SparkSession, folder: str, article: Article):
        self._spark, self._folder = spark, folder
        metadata_schema = StructType.fromDDL("log_file string, log_file_time timestamp")
        self._shipped_schema = StructType([*article.log_schema, *metadata_schema])
        self._distributor = Distributor(spark, f"{folder}/transactions", article)
        self._copied = Journal(spark, f"{folder}/copy/history")
        self._restored = Journal(spark, f"{folder}/restore/history")
        self.destination = f"{folder}/destination"
        self.standby = Replica(spark, f"{folder}/standby", article)

    def start_copy(
        self, log_df: DataFrame, options: Pacing = CONTINUOUSLY
    ) -> StreamingQuery:
        """Start copying log files to the destination on the executors, recording the file names.

        Replaying a batch after a restart is safe because records are deduplicated downstream.
        """

        def copy_batch(batch_df: DataFrame, _: int) -> None:
            observation = Observation()
            batch_df.observe(observation, _latest_log_file()).write.parquet(
                self.destination, mode="append"
            )
            self._record(self._copied, observation)

        metadata_columns = {
            "log_file": col("_metadata.file_name"),
            "log_file_time": col("_metadata.file_modification_time"),
        }
        return start_batches(
            log_df.withColumns(metadata_columns),
            copy_batch,
            f"{self._folder}/copy",
            options,
        )

    def start_restore(self, options: Pacing = CONTINUOUSLY) -> StreamingQuery:
        """Start restoring log files from the destination directory to the standby."""

        def restore_batch(batch_df: DataFrame, batch_id: int) -> None:
            observation = Observation()
            log_df = batch_df.observe(observation, _latest_log_file()).drop(
                "log_file", "log_file_time"
            )
            with temporary_stages(self._spark) as stage:
                self._distributor.receive(stage(log_df), batch_id)
            self.standby.catch_up(self._distributor)
            self._record(self._restored, observation)

        files.make_folder(self._spark, self.destination)
        shipped_df = self._spark.readStream.schema(self._shipped_schema).parquet(
            self.destination
        )
        return start_batches(
            shipped_df, restore_batch, f"{self._folder}/restore", options
        )

    def run(self, log_df: DataFrame, options: Pacing) -> None:
        """Run both jobs sequentially if `until_idle` is set, or concurrently until either stops."""
        if options.until_idle:
            self.start_copy(log_df, options).awaitTermination()
            self.start_restore(options).awaitTermination()
            return
        queries = [self.start_copy(log_df, options), self.start_restore(options)]
        try:
            while not any(query.awaitTermination(timeout=1) for query in queries):
                continue
        finally:
            for query in queries:
                query.stop()

    @staticmethod
    def _record(history: Journal, observation: Observation) -> None:
        if observation.get["file"] is not None:
            history.add(observation.get)

    def status(self) -> dict[str, str | None]:
        """Return the names of the last copied and last restored source files."""
        histories = {
            "last_copied_file": self._copied,
            "last_restored_file": self._restored,
        }
        return {
            name: (history.last() or {}).get("file")
            for name, history in histories.items()
        }
