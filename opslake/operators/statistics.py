"""Profile a table: value sizes, distinct counts, histograms and key candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    lower,
    max_by,
    octet_length,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from opslake.functions import any_null, named
from opslake.functions.numbers import null_to_zero, integer_divide
from opslake.operators.ordered import with_running_total

LARGE_TABLE_ROWS = 1_000_000
HISTOGRAM_STEPS = 200
# An HLL sketch with 2^14 registers takes 8 KB and has a standard error of about 0.8%.
SKETCH_LOG_REGISTERS = 14
# Storage size in bytes of each fixed-width type.
_FIXED_WIDTHS = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "bigint": 8,
    "float": 4,
    "double": 8,
    "date": 4,
    "timestamp": 8,
    "timestamp_ntz": 8,
}


def normalize_for_comparison(field: StructField) -> Column:
    """Lowercase strings to match the servers' case-insensitive collation; leave other types as is."""
    return (
        lower(named(field.name))
        if field.dataType == StringType()
        else named(field.name)
    )


def stored_bytes(field: StructField) -> Column:
    value = named(field.name)
    width = _FIXED_WIDTHS.get(field.dataType.simpleString())
    size = (
        when(value.isNotNull(), width) if width else octet_length(value.cast("string"))
    )
    return size.cast("long")


def text_bytes(schema: StructType) -> Column:
    """Build an aggregate that sums the UTF-8 byte lengths of all string values."""
    sizes = [
        null_to_zero(stored_bytes(field))
        for field in schema
        if field.dataType == StringType()
    ]
    return null_to_zero(F.sum(sum(sizes, lit(0)))).alias("text_bytes")


def size_aggregates(schema: StructType, key: str) -> list[Column]:
    """Build aggregates for comparing table copies: row count, distinct keys and text bytes."""
    counts = [count("*").alias("row_count"), count_distinct(key).alias("distinct_ids")]
    return [*counts, text_bytes(schema)]


def count_null_cells(schema: StructType) -> Column:
    """Build an aggregate that counts nulls across all columns."""
    null_flags = [named(name).isNull().cast("int") for name in schema.names]
    return null_to_zero(F.sum(sum(null_flags, lit(0)))).alias("null_cells")


def column_statistics(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts, density and sizes per column in one scan."""

    def build_cell(name: str, value: Column, size: Column, weight: int) -> Column:
        return struct(
            lit(name).alias("column_name"),
            value.cast("string").alias("value"),
            size.cast("long").alias("bytes"),
            lit(weight).alias("rows"),
        )

    cells = [
        build_cell(field.name, normalize_for_comparison(field), stored_bytes(field), 1)
        for field in df.schema
    ]
    # Zero-weight placeholders keep every column in the result even if the table is empty.
    placeholders = [build_cell(name, lit(None), lit(None), 0) for name in df.columns]
    unpivoted_df = df.select(inline(array(*cells))).unionByName(
        df.sparkSession.range(1, numPartitions=1).select(inline(array(*placeholders)))
    )
    value_stats = unpivoted_df.groupBy("column_name", "value").agg(
        F.sum("rows").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.max("bytes").alias("longest"),
    )
    is_null = col("value").isNull()
    return value_stats.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(is_null, col("rows"))).alias("null_count"),
        count("value").alias("distinct_count"),
        try_divide(lit(1.0), count("value")).alias("density"),
        (F.sum("bytes") / F.sum(when(~is_null, col("rows")))).alias("mean_bytes"),
        F.max("longest").alias("max_bytes"),
    )


def key_candidates(df: DataFrame) -> DataFrame:
    """Rank columns as key candidates by highest cardinality, then fewest nulls, then integer type."""
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    is_integer = col("column_name").isin(integer_cols)
    # The window processes only one row per column, regardless of table size.
    rank_window = Window.partitionBy("row_count").orderBy(
        desc("distinct_count"), "null_count", is_integer.desc(), "column_name"
    )
    return column_statistics(df).select(
        "column_name",
        try_divide("distinct_count", "row_count").alias("distinct_share"),
        try_divide("null_count", "row_count").alias("null_share"),
        is_integer.alias("is_integer"),
        (col("row_count") >= LARGE_TABLE_ROWS).alias("large_table"),
        row_number().over(rank_window).alias("key_rank"),
    )


def estimate_key_density(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Estimate the cardinality and density of several keys in one scan, shuffling only sketches."""

    def estimate_cardinality(key: Sequence[str]) -> Column:
        key_hash = when(
            ~any_null(key),
            xxhash64(*(normalize_for_comparison(df.schema[name]) for name in key)),
        )
        sketch = hll_sketch_agg(key_hash, SKETCH_LOG_REGISTERS)
        return struct(
            lit(",".join(key)).alias("key_columns"),
            count_if(~any_null(key)).alias("row_count"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    estimates = df.agg(array(*map(estimate_cardinality, keys)).alias("keys")).select(
        inline("keys")
    )
    return estimates.withColumn("density", try_divide(lit(1.0), "distinct_estimate"))


def column_histogram(
    df: DataFrame, column: str, steps: int = HISTOGRAM_STEPS
) -> DataFrame:
    """Compute an exact equi-depth histogram of a column's non-null values.

    Each step reports its upper bound, the number of rows equal to it, and the row and distinct
    counts below it. A value never spans two steps, so frequent values leave gaps in step numbers.
    """
    values_df = df.select(normalize_for_comparison(df.schema[column]).alias("value"))
    counts_df = values_df.filter(col("value").isNotNull()).groupBy("value").count()
    cumulative_df, total = with_running_total(
        counts_df, ["value"], "count", "rows_so_far"
    )
    step = integer_divide(col("rows_so_far") * steps + (total - 1), total).cast("int")
    upper_bound_count = max_by("count", "rows_so_far")
    return cumulative_df.groupBy(step.alias("step")).agg(
        F.max("value").alias("range_hi_key"),
        upper_bound_count.alias("eq_rows"),
        (F.sum("count") - upper_bound_count).alias("range_rows"),
        (count("*") - 1).alias("distinct_range_rows"),
    )
