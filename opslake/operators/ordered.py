"""Skew-resistant ordered operations: running totals, previous values and row numbering.

A standard window sorts each group in a single task. Here, rows are range-partitioned by the sort
order into partitions of similar size, regardless of skew. Partitions are scanned in parallel, each
starting from the totals of the preceding partitions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from opslake.functions import ColumnOrName
from opslake.sources.workspace import Stager, stage

# `monotonically_increasing_id` stores the row offset within a partition in its lower 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def _range_partition(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add the range partition id as `_slice`. Bounds are sampled, so materialize before reuse."""
    return rows.repartitionByRange(*order).withColumn("_slice", spark_partition_id())


def with_preceding(
    rows: DataFrame,
    name: str,
    aggregate: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    store: Stager = stage,
) -> DataFrame:
    """Add the aggregate of `value` over all preceding rows in the group, or null if there are none.

    `aggregate` is `F.sum`, `F.min` or `F.max`. To get the previous row, use `F.max` on a struct
    that starts with the sort columns. Small groups fit in one partition; skewed groups span many.
    """
    partitioned_df = store(_range_partition(rows, [xxhash64(*keys), *order]))
    partitioned_df = partitioned_df.withColumns({"_value": value, "_is_row": lit(True)})
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    partition_window = preceding.partitionBy(*keys).orderBy("_slice")
    prefix_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(aggregate("_value").alias("_value"))
        .withColumns(
            {
                "_value": aggregate("_value").over(partition_window),
                "_is_row": lit(False),
            }
        )
        .filter(col("_value").isNotNull())
    )
    row_window = preceding.partitionBy(*keys, "_slice").orderBy("_is_row", *order)
    return (
        partitioned_df.unionByName(prefix_df, allowMissingColumns=True)
        .withColumn(name, aggregate("_value").over(row_window))
        .filter("_is_row")
        .drop("_slice", "_value", "_is_row")
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in the column `name`.

    Spark also applies the limit in each input task, so a skewed group shuffles only its top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= limit)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order, 1, "_position").drop("_position")


def _partition_offsets(partitioned_df: DataFrame, weight: Column) -> tuple[Column, int]:
    """Sum `weight` over preceding partitions and overall. Collects one value per partition."""
    totals = dict(partitioned_df.groupBy("_slice").agg(F.sum(weight)).collect())
    ordered_totals = (
        totals.get(index) or 0 for index in range(max(totals, default=0) + 1)
    )
    offsets = list(accumulate(ordered_totals, initial=0))
    lookup = expr("array(" + ", ".join(f"{offset}L" for offset in offsets) + ")")
    return get(lookup, col("_slice")), offsets[-1]


def number_rows(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str, store: Stager = stage
) -> DataFrame:
    """Add consecutive row numbers from 1, materialized so they are stable across retries."""
    row_index = monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
    partitioned_df = store(
        _range_partition(rows, order)
        .sortWithinPartitions(*order)
        .withColumn(name, row_index)
    )
    offset, _ = _partition_offsets(partitioned_df, lit(1))
    return partitioned_df.withColumn(name, offset + col(name) + 1).drop("_slice")


def with_running_total(
    rows: DataFrame, order: Sequence[ColumnOrName], weight: str, name: str
) -> tuple[DataFrame, int]:
    """Add an inclusive running total of the integer `weight`, and also return the grand total."""
    partitioned_df = stage(_range_partition(rows, order))
    offset, total = _partition_offsets(partitioned_df, col(weight))
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn(name, offset + F.sum(weight).over(window)).drop(
            "_slice"
        ),
        total,
    )
