"""Column expressions for cases where no built-in Spark function has the required semantics."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(quote_identifier(name))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def is_true(condition: Column) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return coalesce(condition, lit(False))


def any_true(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_true(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_null(column_names: Iterable[str]) -> Column:
    """Check whether any of the given columns is null."""
    return any_true(named(name).isNull() for name in column_names)
