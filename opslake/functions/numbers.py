"""Exact arithmetic on counts, sizes and durations."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    isnan,
    lit,
    nullif,
    try_divide,
)

from opslake.functions import ColumnOrName, as_column

PAGES_PER_MB = 128
BYTES_PER_MB = 1024 * 1024


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero; null if the divisor is zero."""
    return call_function("div", as_column(dividend), nullif(lit(divisor), lit(0)))


def decimal_divide(dividend: ColumnOrName, divisor: int, decimal_type: str) -> Column:
    """Divide an integer as a decimal, rounding half away from zero; null on overflow."""
    return (as_column(dividend).cast("decimal(19,0)") / divisor).try_cast(decimal_type)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `total`; null if `total` is zero."""
    return try_divide(as_column(part) * 100.0, as_column(total))


def has_bit(mask: ColumnOrName, flag: int) -> Column:
    """Check whether `flag` (a bit value, not a position) is set in a bitmask."""
    return as_column(mask).bitwiseAND(flag) != 0


def is_finite(value: ColumnOrName) -> Column:
    """Check that a double is neither NaN nor infinite. Supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def exceeds(value: ColumnOrName, threshold: float) -> Column:
    """Check `value > threshold`, excluding NaN, which Spark orders above every number."""
    return (as_column(value) > threshold) & ~isnan(value)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))
