"""Bulk updates, deletes and inserts as whole-table transformations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct, when
from pyspark.sql.types import StructType

from opslake.errors import SchemaError
from opslake.functions import is_true


@dataclass(frozen=True, eq=False)
class Update:
    """Set columns in matching rows to literals or expressions over the pre-update row."""

    assignments: Mapping[str, Any]
    where: Column | bool = True


@dataclass(frozen=True, eq=False)
class Delete:
    """Delete the rows that match the condition."""

    where: Column | bool = True


Statement = Update | Delete


def statement_from_sql(
    assignments: Mapping[str, str] | None = None,
    where: str = "true",
    delete: bool = False,
) -> Statement:
    """Build an `Update` or `Delete` from Spark SQL value and condition expressions."""
    if bool(assignments) == delete:
        raise ValueError("a statement needs either assignments or delete")
    if delete:
        return Delete(expr(where))
    return Update(
        {name: expr(value) for name, value in assignments.items()}, expr(where)
    )


def apply_statements(
    df: DataFrame,
    statements: Mapping[str, Statement],
    observation: Observation | None = None,
) -> DataFrame:
    """Apply named statements in order, in a single pass and without a shuffle.

    Once the result has been computed, `observation` holds each statement's affected row count.
    """
    result_df = df.withColumn("_alive", lit(True))
    counts = []
    for index, (name, statement) in enumerate(statements.items()):
        is_affected = col(f"_hit_{index}")
        condition = col("_alive") & is_true(lit(statement.where))
        result_df = result_df.withColumn(f"_hit_{index}", condition)
        counts.append(count_if(is_affected).alias(name))
        if isinstance(statement, Delete):
            result_df = result_df.withColumn("_alive", col("_alive") & ~is_affected)
        else:
            result_df = result_df.withColumns(
                _build_assignments(statement, is_affected, df.schema)
            )
    if observation is not None:
        result_df = result_df.observe(observation, *counts)
    return result_df.filter("_alive").select(*df.columns)


def _build_assignments(
    update: Update, is_affected: Column, schema: StructType
) -> dict[str, Column]:
    return {
        name: when(is_affected, lit(value).cast(schema[name].dataType)).otherwise(
            col(name)
        )
        for name, value in update.assignments.items()
    }


def with_defaults(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Any]
) -> DataFrame:
    """Align to `schema`, filling missing columns with defaults or null. Explicit nulls are kept."""
    if unknown_cols := set(df.columns) - set(schema.names):
        raise SchemaError(f"the table has no columns {sorted(unknown_cols)}")
    missing_cols = {
        field.name: lit(defaults.get(field.name)).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    return df.withColumns(missing_cols).select(*schema.names)


def generate_rows(
    spark: SparkSession,
    templates: Sequence[Mapping[str, Any]],
    num_copies: int,
    counter_col: str,
) -> DataFrame:
    """Repeat each literal template row `num_copies` times, numbered from 1 in `counter_col`."""
    template_structs = [
        struct(*(lit(value).alias(name) for name, value in template.items()))
        for template in templates
    ]
    counter_df = spark.range(1, num_copies + 1).toDF(counter_col)
    return counter_df.select(counter_col, inline(array(*template_structs)))
