"""Store session samples with validity intervals for point-in-time lookups."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, unix_micros, when

from opslake.functions import any_true
from opslake.functions.times import MICROS_PER_SECOND, epoch_micros
from opslake.operators.compare import row_hash
from opslake.operators.joins import compute_value_ranges
from opslake.operators.ordered import with_preceding
from opslake.sources.schemas import SERVER_KEY
from opslake.sources.tables import Table
from opslake.sources.workspace import scratch_space, stage

SESSION_SLOT_KEY = (*SERVER_KEY, "session_id")
_HOUR_MICROS = 3600 * MICROS_PER_SECOND
_END_OF_TIME = 2**63 - 1


class SessionSampleHistory:
    """Lets a batch read only the samples valid at its event times, regardless of their age.

    Each session's latest sample has an open-ended interval, and these are stored in a separate
    part. New samples are compared only with open samples, so closed ones are not reread or
    rewritten. A late sample may therefore get too long a validity interval, which makes it an
    extra join candidate but never an incorrect match.
    """

    def __init__(self, samples_df: DataFrame, path: str):
        self._samples = samples_df
        self.table = Table(samples_df.sparkSession, path)

    def _files(self, high_water_mark: int) -> tuple[int, str | None, str | None]:
        """Return the latest file mtime and listing checksums for all files and for old files."""
        paths = self._samples.inputFiles()
        files_df = (
            self.table.spark.read.format("binaryFile").load(paths).drop("content")
        )
        mtime = unix_micros("modificationTime")
        file_hash = row_hash(files_df.columns)
        checksums = (
            F.sum(term).cast("string")
            for term in (file_hash, when(mtime <= high_water_mark, file_hash))
        )
        return files_df.agg(coalesce(F.max(mtime), lit(0)), *checksums).first()

    def refresh(self) -> None:
        """Load samples from new files incrementally, or rebuild the table if old files changed."""
        metadata = self.table.notes()
        try:
            mtime = self._samples.metadataColumn("_metadata")["file_modification_time"]
            latest_mtime, all_files_checksum, old_files_checksum = self._files(
                metadata.get("newest", 0)
            )
        except AnalysisException:
            # Samples not read directly from files have no file metadata, so do a full refresh.
            return self._add(self._samples, keep_stored=False)
        if not old_files_checksum or old_files_checksum != metadata.get("files"):
            self._add(
                self._samples,
                keep_stored=False,
                newest=latest_mtime,
                files=all_files_checksum,
            )
        elif latest_mtime > metadata["newest"]:
            new_df = self._samples.filter(unix_micros(mtime) > metadata["newest"])
            self._add(
                new_df, keep_stored=True, newest=latest_mtime, files=all_files_checksum
            )

    def _add(self, new_df: DataFrame, keep_stored: bool, **metadata: object) -> None:
        valid_from, retained_parts = col("since"), []
        samples_df = new_df.withColumn("since", epoch_micros("captured_at"))
        if keep_stored:
            version = self.table.version()
            retained_parts = [
                part for part in version.parts if part.path != version.notes["open"]
            ]
            previous_open_parts = [
                part for part in version.parts if part.path == version.notes["open"]
            ]
            samples_df = samples_df.unionByName(
                self.table.read_parts(previous_open_parts, version.schema).drop("until")
            )
        with scratch_space(self.table.spark):
            intervals_df = with_preceding(
                samples_df,
                "until",
                F.min,
                valid_from,
                keys=SESSION_SLOT_KEY,
                order=[-valid_from],
            )
            intervals_df = stage(intervals_df.fillna({"until": _END_OF_TIME}))
            is_open = col("until") == _END_OF_TIME
            # Cluster samples by end hour, then sort by start time.
            sort_keys = floor(col("until") / _HOUR_MICROS), valid_from
            closed_part = self.table.write_part(
                intervals_df.filter(~is_open).orderBy(*sort_keys)
            )
            open_part = self.table.write_part(intervals_df.filter(is_open))
        self.table.publish(
            [*retained_parts, closed_part, open_part],
            intervals_df.schema,
            open=open_part.path,
            **metadata
        )

    def holding_at(self, df: DataFrame, time_column: str) -> DataFrame:
        """Return candidate samples whose validity intervals overlap the time ranges in `df`."""
        overlaps_range = any_true(
            (col("since") <= end) & (col("until") > start)
            for start, end in compute_value_ranges(df, epoch_micros(time_column))
        )
        return self.table.read().filter(overlaps_range).select(*self._samples.columns)
