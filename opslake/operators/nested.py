"""Flatten nested arrays and structs into rows and columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, explode_outer

from opslake.functions import ColumnOrName


def unnest(
    df: DataFrame, array_col: ColumnOrName, name: str, outer: bool = False
) -> DataFrame:
    """Explode an array into one row per non-null element, in the new column `name`.

    With `outer`, rows with no non-null elements are kept, with a null in that column.
    """
    if outer:
        return df.withColumn(name, explode_outer(array_compact(array_col)))
    return df.withColumn(name, explode(array_col)).filter(col(name).isNotNull())


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate an expensive expression only once per row.

    The optimizer inlines a regular column's expression into every downstream filter on it, but
    does not inline generator output.
    """
    return df.withColumn(name, explode(array(expr)))
