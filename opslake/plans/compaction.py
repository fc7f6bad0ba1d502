"""Compact a table's small or overlapping files without changing its rows."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from opslake.errors import VerificationError
from opslake.functions.numbers import null_to_zero
from opslake.operators import layout
from opslake.operators.compare import row_hash
from opslake.operators.joins import skew_join
from opslake.operators.statistics import size_aggregates
from opslake.session import run_concurrently
from opslake.sources import files
from opslake.sources.tables import Part, Table, Version, part_path
from opslake.sources.workspace import scratch_space

TARGET_FILE_BYTES = 128 * 1024 * 1024
MODES = ("rebuild", "reorganize", "shrink")


@dataclass(frozen=True)
class FileSet:
    """A table's file count, number of files overlapping an earlier one, row count and checksum."""

    files: int
    overlapping_files: int
    rows: int
    checksum: int


@dataclass(frozen=True)
class Compaction:
    """Compacted files verified to contain exactly the rows of the `source` version."""

    source: Version
    parts: list[Part]
    before: FileSet
    after: FileSet


def rebuilt(stored_df: DataFrame, key: str) -> DataFrame:
    """Range-partition a stored table's rows so that they are written in key order."""
    return layout.range_partition_by_key(
        layout.with_row_address(stored_df), [key]
    ).select(*stored_df.columns)


def compact(
    table: Table, key: str, mode: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> Compaction:
    """Prepare and publish a compaction, unless the table was modified concurrently."""
    compaction = prepare_compaction(table, key, mode, target_file_bytes)
    source = compaction.source
    table.publish(
        compaction.parts, source.schema, follows=source.number, compacted=mode
    )
    return compaction


def compare_modes(table: Table, key: str) -> DataFrame:
    """Compact the current version in every mode and return file metrics for each.

    Each result is published as a separate version, and the `rebuild` result ends up current.
    """
    modes = MODES[::-1]
    compactions = run_concurrently(
        table.spark, lambda mode: prepare_compaction(table, key, mode), modes
    )
    version, metrics_dfs = compactions[0].source, []
    for mode, compaction in zip(modes, compactions):
        version = table.publish(
            compaction.parts, version.schema, version.number, compacted=mode
        )
        # Shrink mode does not sort, so the overlap metric does not apply.
        overlap_count = None if mode == "shrink" else compaction.after.overlapping_files
        metrics_df = table.read(version).agg(
            lit(mode).alias("mode"),
            *size_aggregates(version.schema, key),
            lit(overlap_count).cast("long").alias("overlapping_files"),
            lit(compaction.before.files).cast("long").alias("files_before"),
            lit(compaction.after.files).cast("long").alias("files_after"),
        )
        metrics_dfs.append(metrics_df)
    return reduce(DataFrame.unionByName, metrics_dfs)


def prepare_compaction(
    table: Table, key: str, mode: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> Compaction:
    """Write and verify compacted files for the current version without publishing them.

    `rebuild` sorts all rows by the key. `reorganize` sorts only files with overlapping key ranges
    and reuses the rest. `shrink` coalesces files to about `target_file_bytes` each without sorting.
    """
    if mode not in MODES:
        raise ValueError(f"the mode must be one of {MODES}")
    source = table.version()
    df = table.read(source)
    with scratch_space(table.spark):
        file_stats, before = _describe(df, key)
        if mode == "rebuild":
            parts = [table.write_part(rebuilt(df, key))]
        elif mode == "reorganize":
            parts = _reorganize(table, source, key, file_stats)
        else:
            part_sizes = [
                files.size_in_bytes(table.spark, table.location(part))
                for part in source.parts
            ]
            target_file_count = min(
                math.ceil(sum(part_sizes) / target_file_bytes), before.files - 1
            )
            parts = [table.write_part(df.coalesce(max(target_file_count, 1)))]
        _, after = _describe(table.read_parts(parts, source.schema), key)
    if (after.rows, after.checksum) != (before.rows, before.checksum):
        raise VerificationError(f"the {mode} of {table.path} changed its rows")
    return Compaction(source, parts, before, after)


def _describe(stored_df: DataFrame, key: str) -> tuple[DataFrame, FileSet]:
    """Compute per-file statistics and their totals in a single scan."""
    checksum = F.sum(row_hash(stored_df.columns)).alias("checksum")
    file_stats = layout.mark_overlaps(layout.file_ranges(stored_df, key, checksum))
    totals = file_stats.agg(
        count("*"),
        count_if("overlaps"),
        null_to_zero(F.sum("rows")),
        null_to_zero(F.sum("checksum")),
    )
    return file_stats, FileSet(*map(int, totals.first()))


def _reorganize(
    table: Table, source: Version, key: str, file_stats: DataFrame
) -> list[Part]:
    file_clusters = layout.with_clusters(file_stats).select(
        part_path("file").alias("_file"),
        col("cluster").alias("_cluster"),
        "rows",
        bool_or("overlaps").over(Window.partitionBy("cluster")).alias("crosses"),
    )
    retained_files, overlapping_files = [], []
    for path, _, row_count, has_overlap in file_clusters.collect():
        (overlapping_files if has_overlap else retained_files).append(
            Part(path, row_count)
        )
    if not overlapping_files:
        return retained_files
    overlapping_df = layout.with_row_address(
        table.read_parts(overlapping_files, source.schema)
    )
    overlapping_df = overlapping_df.withColumn(
        "_file", part_path("_metadata.file_path")
    )
    clustered_df = skew_join(
        overlapping_df, file_clusters.select("_file", "_cluster"), ["_file"]
    )
    sorted_df = layout.range_partition_by_key(clustered_df, ["_cluster", key])
    # Partition by cluster so that no new file spans a retained file lying between two clusters.
    return [
        *retained_files,
        table.write_part(
            sorted_df.select(*source.schema.names, "_cluster"), ["_cluster"]
        ),
    ]
