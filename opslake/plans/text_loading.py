"""Load text exports of traces and events into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from opslake.operators.constraints import drop_duplicate_rows
from opslake.session import run_concurrently
from opslake.sources.schemas import EVENTS, SERVER_KEY, TRACE
from opslake.sources.tables import Table
from opslake.sources.text_exports import SPLIT_ABOVE_BYTES, read_csv, read_event_lines
from opslake.sources.workspace import scratch_space, stage


class TextLoad:
    """Loader for a directory's `trace`, `events` and `rejected_lines` tables. Loads overwrite them."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.trace = Table(spark, f"{folder}/loaded_trace")
        self.events = Table(spark, f"{folder}/loaded_events")
        self.rejected_lines = Table(spark, f"{folder}/rejected_lines")

    def load_trace(self, pattern: str, split_above: int = SPLIT_ABOVE_BYTES) -> None:
        """Load and deduplicate CSV trace rows from a directory or glob pattern."""
        with scratch_space(self._spark):
            parsed = stage(read_csv(self._spark, pattern, TRACE, split_above))
            self.trace.replace(drop_duplicate_rows(parsed, TRACE.key))

    def load_events(self, pattern: str) -> None:
        """Load and deduplicate events, taking `event_type` and `event_time` from the XML root.

        Empty or malformed lines are quarantined in `rejected_lines` with their source file name.
        """
        lines = read_event_lines(self._spark, pattern).withColumns(
            {
                "event_type": col("document.name"),
                "event_time": col("document.timestamp"),
                "file_name": when(isnull("document.fields"), col("file_name")),
            }
        )
        with scratch_space(self._spark):
            parsed = stage(lines.drop("document"))
            self.rejected_lines.replace(parsed.dropna(subset="file_name").distinct())
            valid_events = parsed.filter(isnull("file_name")).drop("file_name")
            self.events.replace(drop_duplicate_rows(valid_events, EVENTS.key))

    def load(self, trace_pattern: str, event_pattern: str) -> DataFrame:
        """Load traces and events concurrently, and return every record with its `outcome`."""
        tasks = ((self.load_trace, trace_pattern), (self.load_events, event_pattern))
        run_concurrently(self._spark, lambda task: task[0](task[1]), tasks)
        trace_records = self.trace.read().select(
            lit("trace").alias("source"),
            col("row_id").alias("record_id"),
            *SERVER_KEY,
            lit("loaded").alias("outcome"),
            col("event_class").cast("string").alias("event_type"),
            col("start_time").alias("event_time"),
            col("text_data").alias("text"),
            "duration",
            "filter_cols",
            "binary_data",
        )
        loaded = self.events.read().withColumn("outcome", lit("loaded"))
        rejected = self.rejected_lines.read().drop("file_name").distinct()
        event_records = loaded.unionByName(
            rejected.withColumn("outcome", lit("rejected"))
        ).select(
            lit("event").alias("source"),
            col("event_id").alias("record_id"),
            *SERVER_KEY,
            "outcome",
            "event_type",
            "event_time",
            col("event_data").alias("text"),
        )
        return trace_records.unionByName(event_records, allowMissingColumns=True)
