"""Joins that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, lit, struct, when, xxhash64

from opslake.functions import ColumnOrName, any_true, as_column
from opslake.operators.ordered import with_preceding
from opslake.sources.workspace import Stager, stage

MAX_VALUE_RANGES = 64
MAX_BROADCAST_KEYS = 50_000


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution can always split hot keys in `rows` across tasks.

    Spark splits a skewed join partition only if no other operator relies on the join's two
    shuffles. That fails when an adjacent aggregate or join uses the same keys, such as when group
    totals are joined back to their rows. Adding a hash of the keys as an extra join key gives the
    join its own partitioning. Spark still decides whether to broadcast either side.

    `how` is inner, left, semi or anti.
    """
    schema = rows.schema.toNullable()
    key_hash = xxhash64(*(col(key).cast(schema[key].dataType) for key in keys))
    hashed_df = rows.withColumn("_route", key_hash)
    return hashed_df.join(
        other.withColumn("_route", key_hash), ["_route", *keys], how
    ).drop("_route")


def hint_shuffle_if_large(keys: DataFrame, max_rows: int) -> DataFrame:
    """Hint a sort-merge join if `keys`, with up to `max_rows` rows, may be too large to broadcast.

    Spark estimates the size of a stored table's keys as a fraction of its compressed file size.
    Millions of keys can therefore look small and be collected to the driver for every join.
    """
    return keys.hint("merge") if max_rows > MAX_BROADCAST_KEYS else keys


def fan_out_join(
    rows: DataFrame, skewed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with hot keys in `skewed_df`, the side that Spark cannot split in an outer join."""
    unmatched_df = skew_join(rows, skewed_df.select(*keys).distinct(), keys, "anti")
    return skew_join(skewed_df, rows, keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def compute_value_ranges(rows: DataFrame, value: ColumnOrName) -> list[tuple[int, int]]:
    """Return up to `MAX_VALUE_RANGES` ranges covering the integer values, excluding large gaps."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    if low is None:
        return []
    width = (high - low) // MAX_VALUE_RANGES + 1
    bucket = floor((as_column(value).cast("decimal(20,0)") - low) / width)
    bounds = (
        rows.filter(isnotnull(value))
        .groupBy(bucket)
        .agg(F.min(value), F.max(value))
        .collect()
    )
    ranges = []
    for _, start, end in sorted(bounds):
        should_merge = ranges and start - ranges[-1][1] <= width
        ranges.append((ranges.pop()[0] if should_merge else start, end))
    return ranges


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a range predicate covering the ids in `rows`, so Parquet can skip unrelated history.

    A late-arriving row adds its own narrow range instead of widening the range of the other rows.
    """
    return any_true(
        col(column).between(*bounds) for bounds in compute_value_ranges(rows, column)
    )


def build_in_filter(rows: DataFrame, column: str) -> Column:
    """Build a pushdown IN filter matching the non-null values, or a no-op if there are too many."""
    values = [
        value for (value,) in rows.select(column).distinct().take(MAX_VALUE_RANGES + 1)
    ]
    return col(column).isin(values) if len(values) <= MAX_VALUE_RANGES else lit(True)


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    history_time_col: str,
    store: Stager = stage,
) -> DataFrame:
    """Join each row to the latest history record for its key at or before its timestamp.

    Both inputs are unioned into one timeline and the history is forward-filled, so cost scales
    with the sum of their sizes rather than the product. Unmatched rows get nulls.
    """
    value_cols = [
        name for name in history.columns if name not in (*keys, history_time_col)
    ]
    states = history.dropna(subset=[*keys, history_time_col]).select(
        *keys,
        col(history_time_col).alias(time_col),
        struct(history_time_col, *value_cols).alias("_state"),
    )
    is_left_row = col("_state").isNull()
    timeline = with_preceding(
        rows.unionByName(states, allowMissingColumns=True),
        "_latest",
        F.max,
        col("_state"),
        keys=keys,
        # The hash lets rows with the same key and timestamp spread across partitions.
        order=[time_col, is_left_row, xxhash64(*rows.columns)],
        store=store,
    )
    latest = when(col(time_col).isNotNull(), col("_latest"))
    return timeline.filter(is_left_row).select(
        *rows.columns,
        *(latest[name].alias(name) for name in (history_time_col, *value_cols)),
    )
