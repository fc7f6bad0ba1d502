"""Compact column summaries that can be merged without rescanning the data.

Counts and sizes are exact. Distinct counts use HyperLogLog, with a standard error of 0.8%. Integer
quantiles use a KLL sketch, with a rank error within 0.3% at 99% confidence. Merging does not
increase either error, and a summary stays under 40 KB regardless of row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructField

from opslake.functions import named
from opslake.functions.numbers import null_to_zero
from opslake.operators.statistics import (
    SKETCH_LOG_REGISTERS,
    normalize_for_comparison,
    stored_bytes,
)
from opslake.sources.literals import create_literal_df

RANK_SKETCH_SIZE = 1024
DECILES = tuple(i / 10 for i in range(1, 10))
SUMMARY_SCHEMA = (
    "part string, column_name string, row_count bigint, value_count bigint, total_bytes bigint, "
    "distinct_sketch binary, rank_sketch binary"
)


def summarize(df: DataFrame, partition_col: Column) -> DataFrame:
    """Summarize every column per `partition_col` value in one scan, as `SUMMARY_SCHEMA` rows."""

    def summarize_column(field: StructField) -> Column:
        value = named(field.name)
        rank_sketch = lit(None).cast("binary")
        # Hash values first because the HLL sketch ignores empty strings.
        value_hash = when(value.isNotNull(), xxhash64(normalize_for_comparison(field)))
        if isinstance(field.dataType, IntegralType):
            sketch = kll_sketch_agg_bigint(value.cast("long"), RANK_SKETCH_SIZE)
            rank_sketch = when(count(value) > 0, sketch)
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count(value).alias("value_count"),
            null_to_zero(F.sum(stored_bytes(field))).alias("total_bytes"),
            hll_sketch_agg(value_hash, SKETCH_LOG_REGISTERS).alias("distinct_sketch"),
            rank_sketch.alias("rank_sketch"),
        )

    summaries = array(*map(summarize_column, df.schema)).alias("columns")
    return (
        df.groupBy(partition_col.alias("part"))
        .agg(summaries)
        .select("part", inline("columns"))
    )


def merge_summaries(summaries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Merge summaries into one row of overall statistics per column.

    Distinct counts of strings are case-insensitive. `deciles` holds nine values that occur in the
    data, and is null unless the column contains integers.
    """
    columns_df = create_literal_df(
        summaries.sparkSession, zip(columns), "column_name string"
    )
    merged_df = (
        summaries.unionByName(columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ("row_count", "value_count")
            ),
            try_divide(F.sum("total_bytes"), F.sum("value_count")).alias("mean_bytes"),
            hll_sketch_estimate(hll_union_agg("distinct_sketch")).alias("distinct"),
            count("rank_sketch").alias("rank_sketches"),
            kll_merge_agg_bigint("rank_sketch", RANK_SKETCH_SIZE).alias("ranks"),
        )
    )
    deciles = kll_sketch_get_quantile_bigint("ranks", lit(list(DECILES)))
    return merged_df.select(
        "column_name",
        "row_count",
        (col("row_count") - col("value_count")).alias("null_count"),
        "mean_bytes",
        least("distinct", "value_count").alias("distinct_estimate"),
        when(col("rank_sketches") > 0, deciles).alias("deciles"),
    )
