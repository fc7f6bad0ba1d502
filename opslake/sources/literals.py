"""Build small DataFrames from literal rows, such as a job's summary counts."""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Like `createDataFrame`, but embed rows as query plan literals to avoid a Python worker."""
    struct_type = StructType.fromDDL(schema)
    row_structs = [
        struct(
            *(
                lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, struct_type, strict=True)
            )
        )
        for row in rows
    ]
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        inline(array(*row_structs).cast(ArrayType(struct_type)))
    )
