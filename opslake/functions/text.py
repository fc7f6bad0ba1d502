"""String matching and formatting that follow the conventions of the monitored servers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    rtrim,
    substring_index,
)

from opslake.functions import ColumnOrName

_LAST_PATH_SEGMENT_PATTERN = r"\\[^\\]*+\z"


def isin_ignore_case(text: ColumnOrName, *values: str) -> Column:
    """Check whether the text equals any of the values, ignoring case but not accents or spaces."""
    return lower(text).isin([value.lower() for value in values])


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether the text contains the literal substring, ignoring case."""
    return lower(text).contains(substring.lower())


def starts_with_ignore_case(text: ColumnOrName, prefix: str) -> Column:
    """Check whether the text starts with the literal prefix, ignoring case."""
    return lower(text).startswith(prefix.lower())


def unpadded_length(text: ColumnOrName) -> Column:
    """Return the length used for length constraints: code points, excluding trailing spaces."""
    return length(rtrim(text))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals; null if any column is null."""
    return concat(*(lit(part) for part in parts))


def bracketed(name: ColumnOrName) -> Column:
    """Quote a SQL identifier in square brackets, escaping closing brackets by doubling them."""
    return concat_text("[", replace(name, lit("]"), lit("]]")), "]")


def quote_unicode_literal(text: ColumnOrName) -> Column:
    """Quote a string as a SQL Unicode literal, escaping single quotes by doubling them."""
    return concat_text("N'", replace(text, lit("'"), lit("''")), "'")


def hex_literal(value: ColumnOrName) -> Column:
    """Format bytes as `0x` followed by two uppercase hex digits per byte."""
    return concat_text("0x", F.hex(value))


def file_name(path: ColumnOrName) -> Column:
    """Return the last segment of a backslash-separated path."""
    return substring_index(path, "\\", -1)


def sibling_path(path: ColumnOrName, name: str) -> Column:
    """Replace the path's file name with `name`, treating a path with no backslash as a directory."""
    return concat_text(
        regexp_replace(path, _LAST_PATH_SEGMENT_PATTERN, ""), "\\" + name
    )
