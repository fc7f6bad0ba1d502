"""Pair each document with the next one, for instance to compare their fingerprints."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    get,
    last,
    lead,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    when,
)

_RANGES_PER_PARTITION = 4


def _binary_search_floor(bounds: Column, num_bounds: int, value: Column) -> Column:
    """Return the index of the last sorted bound <= `value`, or 0 if `value` is null."""
    steps = [1 << power for power in reversed(range(num_bounds.bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step) <= value, index + step).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `next_text`, the text of the next higher id (wrapping around).

    Null texts become empty strings. Rows with the same id get the same `next_text`, and their
    minimum text is the `next_text` of the previous id. A row with a null id sorts before the first
    id and is never another row's successor. Empty input gives empty output, and other columns are
    ignored.

    Ids are range-partitioned at quantiles, and the first document of each range is replicated to
    the previous range, flagged as `guest`. This shuffles the texts only once and avoids a
    single-partition window.
    """
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_ranges = _RANGES_PER_PARTITION * num_partitions
    doc_id = col("doc_id")
    quantiles = percentile_approx(
        doc_id, [i / num_ranges for i in range(1, num_ranges)], 20 * num_ranges
    )
    min_id, split_points = documents.agg(F.min(doc_id), quantiles).first()
    range_starts = sorted({min_id or 0, *(split_points or ())})
    bounds = expr(f"array({', '.join(f'{start}L' for start in range_starts)})")
    range_id = col("home")
    target_ranges = when(
        get(bounds, range_id) == doc_id,
        array(range_id, pmod(range_id - 1, len(range_starts))),
    )
    replicated_df = documents.select(
        doc_id,
        coalesce("text", lit("")).alias("text"),
        _binary_search_floor(bounds, len(range_starts), doc_id).alias("home"),
    ).select(
        doc_id,
        "text",
        posexplode(target_ranges.otherwise(array(range_id))).alias("guest", "range"),
    )
    range_window = Window.partitionBy("range")
    lead_df = replicated_df.withColumn(
        "below",
        lead("text", default="").over(range_window.orderBy("guest", doc_id, "text")),
    )
    # The window frame ends at the last row with the same id, so duplicates all get its lead value.
    next_text = (
        last("below").over(range_window.orderBy("guest", doc_id)).alias("next_text")
    )
    return (
        lead_df.select(doc_id, "text", next_text, "guest")
        .filter("guest = 0")
        .drop("guest")
    )
