"""Cluster rows into files by several keys so that a lookup on any one key reads only a few files.

Rows are range-partitioned by the first key, each partition by the second, and so on, as in
sort-tile-recursive packing (Leutenegger, Lopez and Edgington, 1997). With k keys and n files, a
value then lies strictly within the ranges of at most about n^(1 - 1/k) files. Unlike with a
space-filling curve, this bound holds regardless of key skew or correlation.

Boundaries come from a sample, as in Spark's own range partitioning, so the full table is shuffled
only once. The row address breaks ties, so rows with equal keys can be split across files.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    expr,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from opslake.operators.layout import ROW_ADDRESS
from opslake.operators.ordered import number_rows
from opslake.sources.workspace import stage

# At this sample size, the probability that a file gets twice its share of rows is below 1e-30.
SAMPLE_ROWS_PER_FILE = 256
MAX_CUTS = 32


def _sort_key(key: str) -> Column:
    return struct(col(key).alias("value"), xxhash64(*ROW_ADDRESS).alias("tie"))


def _split_tiles(
    ranked_sample: DataFrame, num_rows: int, num_files: int, levels_left: int
) -> DataFrame:
    """Split each tile at file boundaries. A tile spans `_files` files starting at index `_tile`."""
    num_subtiles = f"bigint(round(pow(_files, 1D / {levels_left})))"
    file_offset = f"((_rank - 1) * {num_files} div {num_rows} - _tile)"
    subtile_index = f"((({file_offset} + 1) * {num_subtiles} - 1) div _files)"
    start, stop = (
        expr(f"({subtile_index} + {step}) * _files div {num_subtiles}")
        for step in (0, 1)
    )
    tile = col("_tile")
    return ranked_sample.withColumns(
        {"_parent": tile, "_tile": tile + start, "_files": stop - start}
    )


def _assign_subtiles(df: DataFrame, key: str, tiled_sample: DataFrame) -> DataFrame:
    """Assign each row to a subtile of its current tile using the sample's range boundaries."""
    lower_bounds = tiled_sample.groupBy("_parent", "_tile").agg(
        F.min(_sort_key(key)).alias("start")
    )
    sorted_bounds = sort_array(collect_list(struct("_tile", "start")))
    boundaries = stage(
        lower_bounds.groupBy("_parent").agg(sorted_bounds.alias("_cuts"))
    )
    position = col("_position")
    boundary_index = size(
        F.filter("_cuts", lambda boundary: boundary["start"] <= position)
    )
    subtile = element_at("_cuts", greatest(boundary_index, lit(1)))["_tile"]
    keyed_df = df.withColumnRenamed("_tile", "_parent").withColumn(
        "_position", _sort_key(key)
    )
    return (
        keyed_df.join(boundaries, "_parent")
        .withColumn("_tile", subtile)
        .select(*df.columns)
    )


def with_tiles(
    df: DataFrame, keys: Sequence[str], num_files: int
) -> tuple[DataFrame, int]:
    """Add a zero-based `_tile` column and return the DataFrame and the number of tiles.

    `df` must have the `ROW_ADDRESS` columns. No tile is empty, so the row count caps the tile count.
    """
    if not keys or num_files < 1:
        raise ValueError("tiling needs at least one key and one file")
    hash_bucket = pmod(xxhash64(lit("sample"), *ROW_ADDRESS), max(df.count(), 1))
    sample = stage(
        df.filter(hash_bucket < num_files * SAMPLE_ROWS_PER_FILE).select(
            *keys, *ROW_ADDRESS
        )
    )
    sample_size = sample.count()
    root_tile = lit(0).cast("long")
    tiled_df = df.withColumn("_tile", root_tile)
    num_files = min(num_files, sample_size)
    sample = sample.withColumns({"_tile": root_tile, "_files": root_tile + num_files})
    # Cycle through the keys several times if one pass would split a tile into too many subtiles.
    levels = list(keys) * math.ceil(math.log(max(num_files, 1), MAX_CUTS) / len(keys))
    for level, key in enumerate(levels):
        ranked_sample = number_rows(sample, ["_tile", _sort_key(key)], "_rank")
        sample = _split_tiles(
            ranked_sample, sample_size, num_files, len(levels) - level
        )
        tiled_df = _assign_subtiles(tiled_df, key, sample)
    return tiled_df.withColumn("_tile", col("_tile").cast("int")), num_files
