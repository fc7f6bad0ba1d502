"""Cluster rows into files by key, and measure fragmentation from overlapping key ranges."""

from collections.abc import Callable, Sequence
from posixpath import basename

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when, xxhash64

from opslake.functions import ColumnOrName, is_true
from opslake.functions.numbers import exceeds, null_to_zero, percent
from opslake.operators.ordered import number_rows, with_preceding

ROW_ADDRESS = ("_file_id", "_row_index")
FILE_ORDER = ("low", "high", "file")
# Fragmentation percentages above which each maintenance action is recommended.
REBUILD_THRESHOLD_PERCENT = 30
REORGANIZE_THRESHOLD_PERCENT = 5


def fragmentation_action(fragmentation_percent: ColumnOrName) -> Column:
    """Return the recommended maintenance action: REBUILD, REORGANIZE or NONE."""
    return (
        when(exceeds(fragmentation_percent, REBUILD_THRESHOLD_PERCENT), "REBUILD")
        .when(
            exceeds(fragmentation_percent, REORGANIZE_THRESHOLD_PERCENT), "REORGANIZE"
        )
        .otherwise("NONE")
    )


def file_id() -> Column:
    """Return a compact id for a row's source file. Filtering on it prunes whole files."""
    return xxhash64("_metadata.file_path")


def with_row_address(table_df: DataFrame) -> DataFrame:
    """Add the file id and row index, which distinguish even exact duplicates across reads."""
    return table_df.withColumns(
        {"_file_id": file_id(), "_row_index": col("_metadata.row_index")}
    )


def take_first_rows(table_df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows of a stored table's files, preserving read parallelism.

    `DataFrame.limit` would read that many rows from every file and pass them through one task.
    Instead, count files in growing batches until there are enough rows, and read only those files.
    """
    path = col("_metadata.file_path")
    file_names = sorted(map(basename, table_df.inputFiles()))
    counts, num_scanned = {}, 0
    while sum(counts.values()) < limit and num_scanned < len(file_names):
        batch = file_names[num_scanned : num_scanned * 4 + 1]
        num_scanned = num_scanned * 4 + 1
        batch_df = table_df.filter(col("_metadata.file_name").isin(batch))
        counts.update(sorted(batch_df.groupBy(path).count().collect()))
    for index, (file, row_count) in enumerate(counts.items()):
        if row_count >= limit:
            selected_df = table_df.filter(path.isin(list(counts)[: index + 1]))
            return selected_df.filter(
                (path != file) | (col("_metadata.row_index") < limit)
            )
        limit -= row_count
    return table_df.filter(path.isin(list(counts)))


def range_partition_by_key(
    df: DataFrame, key: Sequence[str], num_files: int | None = None
) -> DataFrame:
    """Range-partition rows by key and sort within partitions, nulls first.

    The required `ROW_ADDRESS` columns break ties, spreading a hot key over adjacent partitions
    deterministically across task retries. Without `num_files`, Spark sizes the partitions.
    """
    partition_cols = [*key, xxhash64(*ROW_ADDRESS)]
    partitioned_df = df.repartitionByRange(
        *([num_files] if num_files else []), *partition_cols
    )
    return partitioned_df.sortWithinPartitions(*key)


def file_ranges(
    table_df: DataFrame, key: ColumnOrName, *extra_aggs: Column
) -> DataFrame:
    """Return the row count and the `low` and `high` non-null key of each non-empty `file`."""
    return table_df.groupBy(col("_metadata.file_path").alias("file")).agg(
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        count("*").alias("rows"),
        *extra_aggs
    )


def _aggregate_preceding_files(
    ranges_df: DataFrame,
    name: str,
    aggregate: Callable,
    value: Column,
    owner: Sequence[str],
) -> DataFrame:
    keyed_df = ranges_df.withColumn("_table", lit(0))
    keys = [*owner, "_table"]
    return with_preceding(
        keyed_df, name, aggregate, value, keys=keys, order=FILE_ORDER
    ).drop("_table")


def mark_overlaps(ranges_df: DataFrame, owner: Sequence[str] = ()) -> DataFrame:
    """Add `overlaps`: whether a file's `low` is below any earlier `high` in its `owner` group.

    Files with only null keys never overlap. Avoids sorting all files in a single task.
    """
    running_max_df = _aggregate_preceding_files(
        ranges_df, "reached", F.max, col("high"), owner
    )
    return running_max_df.withColumn(
        "overlaps", is_true(col("low") < col("reached"))
    ).drop("reached")


def with_clusters(overlaps_df: DataFrame) -> DataFrame:
    """Add `cluster`, an id that increases in key order and is shared by overlapping files."""
    starts_cluster = (~col("overlaps")).cast("int")
    clustered_df = _aggregate_preceding_files(
        overlaps_df, "cluster", F.sum, starts_cluster, owner=()
    )
    return clustered_df.withColumn("cluster", null_to_zero("cluster") + starts_cluster)


def rank_files(ranges_df: DataFrame) -> DataFrame:
    """Add a 1-based `file_rank` in key order."""
    ranked_df = number_rows(ranges_df, FILE_ORDER, "file_rank")
    return ranked_df.withColumn("file_rank", col("file_rank").cast("int"))


def has_overlapping_files(ranked_df: DataFrame) -> bool:
    """Check whether any ranked files overlap. Comparing adjacent files is sufficient."""
    previous_df = ranked_df.select((col("file_rank") + 1).alias("file_rank"), "high")
    return (
        not ranked_df.drop("high")
        .join(previous_df, "file_rank")
        .filter("low < high")
        .isEmpty()
    )


def measure_fragmentation(
    overlaps_df: DataFrame, owner: Sequence[str] = ()
) -> DataFrame:
    """Return the percentage of files that overlap an earlier file, and the recommended action."""
    counts_df = overlaps_df.groupBy(*owner).agg(
        count("*").alias("files"), count_if("overlaps").alias("overlapping_files")
    )
    overlap_pct = percent("overlapping_files", "files")
    return counts_df.withColumns(
        {"disorder_percent": overlap_pct, "advice": fragmentation_action(overlap_pct)}
    )


def measure_table_fragmentation(table_df: DataFrame, key: ColumnOrName) -> DataFrame:
    """Measure the fragmentation of a table's data files, excluding those with only null keys."""
    return measure_fragmentation(
        mark_overlaps(file_ranges(table_df, key).filter(isnotnull("low")))
    )
