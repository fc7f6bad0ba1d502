r"""Read and write a lossless, splittable delimited text format.

Quoted CSV with line breaks inside values has to be read from the start of each file. This format
writes separators inside values as escape sequences such as `\u000009`, and null as `\N`. Files of
any size can therefore be split at any row separator and read in parallel.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    replace,
    size,
    split,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StructType

from opslake.functions import named
from opslake.functions.numbers import null_to_zero
from opslake.functions.text import concat_text
from opslake.operators.nested import with_column_evaluated_once
from opslake.operators.ordered import with_preceding

NULL_MARKER = r"\N"
# The text reader drops this character at the start of a file.
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_NESTED_TYPES = (ArrayType, MapType, StructType)


@dataclass(frozen=True)
class Separators:
    """The field delimiter and row terminator of a delimited file."""

    field: str = "\t"
    row: str = "\n"

    def __post_init__(self) -> None:
        if not self.field or not self.row or set(self.field) & set(self.row):
            raise ValueError(
                "the separators must not be empty or have a character in common"
            )
        if re.search(r"[\\0-9A-Za-z]", self.field + self.row):
            raise ValueError(
                "a separator must not hold a backslash, a letter or a digit"
            )

    def escapes(self) -> list[tuple[str, str]]:
        """Return (character, escape sequence) pairs, with the backslash first."""
        special_characters = dict.fromkeys(
            "\\\r\n" + _BYTE_ORDER_MARK + self.field + self.row
        )
        return [
            (character, f"\\u{ord(character):06X}") for character in special_characters
        ]


TAB_SEPARATED = Separators()


def to_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to a string losslessly, using JSON for nested types and hex for binary."""
    if isinstance(data_type, _NESTED_TYPES):
        timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        return to_json(
            value,
            {
                "timestampNTZFormat": timestamp_format,
                "timestampFormat": timestamp_format + "XXX",
            },
        )
    return F.hex(value) if data_type == BinaryType() else value.cast("string")


def from_text(text: Column, data_type: DataType) -> Column:
    """Parse a string produced by `to_text` back into `data_type`."""
    if isinstance(data_type, _NESTED_TYPES):
        return from_json(text, data_type, {"mode": "FAILFAST"})
    return unhex(text) if data_type == BinaryType() else text.cast(data_type)


def _encode(value: Column, data_type: DataType, separators: Separators) -> Column:
    text = to_text(value, data_type)
    for character, escape in separators.escapes():
        text = replace(text, lit(character), lit(escape))
    return coalesce(text, lit(NULL_MARKER))


def unescape_field(field: Column, separators: Separators) -> Column:
    """Unescape a field written by `write_delimited`, converting the null marker to null."""
    text = nullif(field, lit(NULL_MARKER))
    for character, escape in reversed(separators.escapes()):
        text = replace(text, lit(escape), lit(character))
    return when(field.contains("\\"), text).otherwise(field)


def _decode(field: Column, data_type: DataType, separators: Separators) -> Column:
    return from_text(unescape_field(field, separators), data_type)


def write_delimited(
    df: DataFrame, path: str, separators: Separators = TAB_SEPARATED
) -> None:
    """Write a DataFrame as delimited text without a header. `path` must not already exist."""
    fields = [
        _encode(named(field.name), field.dataType, separators) for field in df.schema
    ]
    df.select(concat_ws(separators.field, *fields)).write.text(
        path, lineSep=separators.row
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separators: Separators = TAB_SEPARATED,
) -> DataFrame:
    """Read `write_delimited` output by column position, failing on a field count mismatch."""
    lines_df = split_fields(read_lines(spark, path, separators), separators)
    field_count_error = raise_error(
        concat_text(f"expected {len(schema)} fields in: ", col("line"))
    )
    validated_df = lines_df.filter(
        when(size("fields") == len(schema), True).otherwise(field_count_error)
    )
    return validated_df.select(
        *(
            _decode(get("fields", i), field.dataType, separators).alias(field.name)
            for i, field in enumerate(schema)
        )
    )


def split_fields(lines_df: DataFrame, separators: Separators) -> DataFrame:
    """Split each `line` into a `fields` array of raw values."""
    return with_column_evaluated_once(
        lines_df, "fields", split("line", re.escape(separators.field))
    )


def read_lines(
    spark: SparkSession,
    path: str,
    separators: Separators = TAB_SEPARATED,
    first_row: int = 1,
    last_row: int | None = None,
) -> DataFrame:
    """Read raw rows into a `line` column, optionally within an inclusive 1-based range per file."""
    lines_df = spark.read.text(path, lineSep=separators.row)
    if first_row > 1 or last_row is not None:
        with_position_df = lines_df.select(
            "value",
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
        )
        numbered_df = with_preceding(
            with_position_df,
            "earlier",
            F.sum,
            lit(1),
            keys=["file"],
            order=["block", "place"],
        )
        row_number = null_to_zero("earlier") + 1
        lines_df = numbered_df.filter(
            row_number.between(first_row, row_number if last_row is None else last_row)
        )
    return lines_df.select(col("value").alias("line"))
